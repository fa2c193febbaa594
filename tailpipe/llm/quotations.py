"""Conversations rebuilt from the quotations in their messages.

Mail and forum archives often lose which message answers which, but replies
quote what they answer: lines that begin with ``>``, once per level. Each
message is split into what its author wrote and what is quoted. The quoted text,
normalised and hashed, is joined to the hashes of the messages themselves, which
gives each reply its original. Replies that quote only parts are joined by the
hashes of single lines and paragraphs. Following these links to the first message
gives the conversations, and quotations can be dropped because the order tells them.

Of the messages that share a line or paragraph with a partial quotation, only those
that can hold the most of it are compared: first those with its rarest part, then,
where they lack some of it, those with enough of the other parts.
"""

from __future__ import annotations

import hashlib
import itertools
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tailpipe.plans.materialize import materialize

QUOTE = re.compile(r"^(?:[ \t]*>)+")
#: What is kept of each message's text.
PARSED = {
    "body": T.StringType(), "cuts": T.ArrayType(T.BinaryType()), "quoted": T.BinaryType(), "quoted_own": T.BinaryType(),
    "parts": T.ArrayType(T.ArrayType(T.LongType())),
    "quoted_lines": T.ArrayType(T.LongType()), "quoted_paragraphs": T.ArrayType(T.LongType()),
}
ATTRIBUTION = re.compile(r"^[^\n]{0,200}(?:wrote|writes|schrieb|escribió|a écrit) ?:\s*$")


def split_levels(text: str | None) -> list[tuple[int, str]]:
    """The text's passages as (quote level, lines without their marks); level 0 is the author's own."""
    passages: list[tuple[int, list[str]]] = []
    for line in (text or "").splitlines():
        mark = QUOTE.match(line)
        level = mark.group().count(">") if mark else 0
        line = line[mark.end() :].removeprefix(" ") if mark else line
        if passages and passages[-1][0] == level:
            passages[-1][1].append(line)
        else:
            passages.append((level, [line]))
    return [(level, "\n".join(lines)) for level, lines in passages]


def introduces(line: str) -> bool:
    """Whether the line only says who wrote the quotation below it."""
    return line.rstrip().endswith(":") and ATTRIBUTION.match(line) is not None


def plain_lines(passages: list[tuple[int, str]]) -> list[tuple[int, list[str]]]:
    """The passages' lines up to case and white space; empty where a line has no words or introduces a quotation."""
    plain = lambda line: "" if introduces(line) else " ".join(line.lower().split())
    return [(level, [plain(line) for line in text.split("\n")]) for level, text in passages]


def digest(passages: list[tuple[int, list[str]]]) -> bytes | None:
    """Identifies passages of plain lines; None if no words are left."""
    parts, before = [], None
    for level, lines in passages:
        words = " ".join(filter(None, lines))
        if words:
            # Passages of one level that nothing else separates read as one.
            if level == before:
                parts[-1] += f" {words}"
            else:
                parts.append(f"{level} {words}")
            before = level
    return hashlib.sha256("\n".join(parts).encode("utf-8", "surrogatepass")).digest() if parts else None


def cut_digests(passages: list[tuple[int, list[str]]]) -> list[bytes]:
    """Digests of a message as replies may quote it: its own words, and these with one more level of quotations each."""
    depths = range(1, max((level for level, _ in passages), default=0) + 2)
    cuts = (digest([(level, lines) for level, lines in passages if level < depth]) for depth in depths)
    return list(dict.fromkeys(c for c in cuts if c))


def parts(passages: list[tuple[int, list[str]]]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Lines and paragraphs of the passages, each as (level, hash of level and words), without repeats."""
    found, paragraphs = {}, {}
    for level, lines in passages:
        paragraph: list[str] = []
        for words in [*lines, ""]:
            if words:
                paragraph.append(words)
                found[level, _number(level, words)] = None
            elif paragraph:
                paragraphs[level, _number(level, " ".join(paragraph))] = None
                paragraph = []
    return list(found), list(paragraphs)


def _number(level: int, words: str) -> int:
    found = hashlib.blake2b(f"{level} {words}".encode("utf-8", "surrogatepass"), digest_size=8).digest()
    return int.from_bytes(found, "little", signed=True)


def own_lines(passages: list[tuple[int, str]]) -> list[str]:
    """The lines that the author wrote; a line that introduces the quotation right below it goes."""
    lines: list[str] = []
    for (level, text), (following, _) in zip(passages, [*passages[1:], (0, "")]):
        if level == 0:
            said = text.split("\n")
            last = max((i for i, line in enumerate(said) if line.strip()), default=0)
            if following and introduces(said[last]):
                del said[last]
            lines += said
    return lines


def _parse(batches):
    for batch in batches:
        columns: list[list] = [[] for _ in PARSED]
        for text in batch.column("text"):
            passages = split_levels(text.as_py())
            own = "\n".join(own_lines(passages))
            passages = plain_lines(passages)
            quoted = [(level - 1, lines) for level, lines in passages if level]
            held: list[set[int]] = [set() for _ in range(max((level for level, _ in passages), default=0) + 1)]
            for level, part in itertools.chain(*parts(passages)):
                held[level].add(part)
            quoted_lines, quoted_paragraphs = ([part for _, part in found] for found in parts(quoted))
            row = (
                own.strip(),
                cut_digests(passages),
                digest(quoted),
                digest([(0, [line for level, lines in quoted if level == 0 for line in lines])]),
                [sorted(level) for level in held],
                quoted_lines,
                quoted_paragraphs,
            )
            for column, value in zip(columns, row):
                column.append(value)
        yield pa.record_batch(
            [batch.column("id"), batch.column("sent")] + [pa.array(c, to_arrow_type(k)) for c, k in zip(columns, PARSED.values())],
            ["id", "sent", *PARSED],
        )


def _partly_quoted(parsed: DataFrame, replies: DataFrame) -> DataFrame:
    """For each of ``replies`` (``id``), the older message that holds most of what it quotes (``part_of``).

    It must hold at least half of the quoted lines or half of the quoted paragraphs.
    """
    asking = materialize(
        parsed.join(replies, "id", "left_semi").filter(F.size("quoted_lines") > 0).select(
            "id", F.struct("sent", "id").alias("me"), "quoted_lines", "quoted_paragraphs",
            F.array_union("quoted_lines", "quoted_paragraphs").alias("asked"),
        )
    )
    # Messages alike down to a level are one original for replies that quote no deeper. They are told apart by
    # digests; lists of parts are moved once a message, down to the deepest level at which it is the original.
    wanted = asking.select(F.explode("asked").alias("part")).distinct()
    down_to = F.slice("parts", F.lit(1), F.col("levels"))
    deepest = (
        parsed.select(F.struct("sent", "id").alias("original"), "parts", F.explode(F.sequence(F.lit(1), F.size("parts"))).alias("levels"))
        .select("original", "levels", F.xxhash64(down_to).alias("a"), F.xxhash64(F.lit("b"), down_to).alias("b"))
        .groupBy("levels", "a", "b")
        .agg(F.min("original").alias("original"))
        .groupBy("original")
        .agg(F.max("levels").alias("levels"))
    )
    holders = materialize(
        deepest.join(parsed.select("id", "parts"), F.col("original.id") == F.col("id"))
        .select("original", F.explode(F.array_distinct(F.flatten(down_to))).alias("part"))
        .join(wanted, "part", "left_semi")
    )
    counts = holders.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.min("original").alias("earliest"))
    ranked = materialize(
        asking.select("id", "me", F.explode("asked").alias("part"))
        .join(counts, "part")
        .groupBy("id")
        .agg(F.first("me").alias("me"), F.sort_array(F.collect_list(F.struct("n", "part", "earliest"))).alias("found"))
    )

    def with_part(rows: DataFrame) -> DataFrame:
        """All originals older than ``me`` that hold ``part``."""
        return rows.join(holders, "part").filter(F.col("original") < F.col("me")).select("id", F.col("original.id").alias("of"))

    def compared(pairs: DataFrame) -> DataFrame:
        texts = parsed.select(F.col("id").alias("of"), F.col("sent").alias("of_sent"), F.flatten("parts").alias("held"))
        common = lambda c: F.size(F.array_intersect(c, "held"))
        half = (2 * common("quoted_lines") >= F.size("quoted_lines")) | (2 * common("quoted_paragraphs") >= F.size("quoted_paragraphs"))
        best = F.min(F.struct((-common("asked")).alias("less"), F.col("of_sent"), F.col("of"))).alias("best")
        return pairs.distinct().join(texts, "of").join(asking, "id").filter(half).groupBy("id").agg(best)

    several = ranked.filter(F.size("found") > 1)
    earliest = ranked.select("id", "me", F.explode("found.earliest").alias("original")).filter(F.col("original") < F.col("me"))
    rarest = with_part(several.select("id", "me", F.col("found")[0]["part"].alias("part")))
    first = materialize(compared(earliest.select("id", F.col("original.id").alias("of")).unionByName(rarest)))
    # An original without the rarest part that holds as much as the best so far has one of the next few parts.
    most = F.greatest(F.coalesce(-F.col("best.less"), F.lit(0)), F.lit(2))
    left = several.join(first, "id", "left").withColumn("others", F.size("found") - most).filter("others > 0")
    others = left.select("id", "me", F.explode(F.slice("found.part", F.lit(2), F.col("others"))).alias("part"))
    return first.unionByName(compared(with_part(others))).groupBy("id").agg(F.min("best").alias("best")).select("id", F.col("best.of").alias("part_of"))


def link_quotations(
    messages: DataFrame, id_column: str = "message_id", sent_column: str = "sent", text_column: str = "text"
) -> DataFrame:
    """Conversations of ``messages``, in reply order and without quotations.

    Returns ``id_column``, ``conversation_id`` (the id of its first message),
    ``reply_to`` (null for first messages), ``depth`` (replies before it on its
    branch), ``sent`` and ``body``, sorted by conversation, depth and time.

    A quotation is joined to the message that it repeats in full, down to the
    level at which the reply stops quoting, so nested quotations tell equal
    answers apart; failing that, to the one that holds most of the quoted lines
    and paragraphs, if that is half of either; failing that, to one whose own
    words it repeats. Where
    several messages read alike, the first of them counts as the original. An
    original must be older than the reply (by ``sent``, then id), so links have
    no cycles. Null and empty texts are messages without words: nothing answers
    them. Rows without an id are left out; of rows that share an id, the one
    sent first is kept. Other columns of the input are ignored.
    """
    id_type, sent_type = messages.schema[id_column].dataType, messages.schema[sent_column].dataType
    kinds = {"id": id_type, "sent": sent_type, **PARSED}
    renamed = messages.select(
        F.col(id_column).alias("id"), F.col(sent_column).alias("sent"), F.col(text_column).alias("text")
    )
    unique = (
        renamed.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min(F.struct("sent", "text")).alias("first"))
        .select("id", "first.sent", "first.text")
    )
    parsed = materialize(unique.mapInArrow(_parse, T.StructType([T.StructField(c, k) for c, k in kinds.items()])))

    # One original per digest: a text that many messages repeat never meets itself.
    cuts = parsed.select(F.explode("cuts").alias("cut"), F.struct("sent", "id").alias("original"))
    originals = materialize(cuts.groupBy("cut").agg(F.min("original").alias("original")))

    def first_with(name: str) -> DataFrame:
        return originals.select(F.col("cut").alias(f"of_{name}"), F.col("original").alias(name))

    me = F.struct("sent", "id")
    older = lambda c: F.when(F.col(c) < me, F.col(f"{c}.id"))
    whole = materialize(
        parsed.select("id", "sent", "quoted", "quoted_own")
        .join(first_with("exact"), F.col("quoted") == F.col("of_exact"), "left")
        .join(first_with("near"), F.col("quoted_own") == F.col("of_near"), "left")
        .select("id", F.col("quoted").isNotNull().alias("quotes"), older("exact").alias("exact"), older("near").alias("near"))
    )
    partly = _partly_quoted(parsed, whole.filter(F.col("quotes") & F.col("exact").isNull()).select("id"))
    links = whole.join(partly, "id", "left").select("id", F.coalesce("exact", "part_of", "near").alias("reply_to"))
    # Every message points to an older one; doubling the distance each round finds the first message.
    # Only messages that have not reached it go on, so one long conversation costs the others nothing.
    up = materialize(
        links.select(
            "id", "reply_to", F.coalesce("reply_to", "id").alias("top"), F.col("reply_to").isNotNull().cast("long").alias("depth")
        )
    )
    settled, rising = up.filter("depth = 0"), up.filter("depth > 0")
    while not rising.isEmpty():
        above = up.select(F.col("id").alias("of"), F.col("top").alias("further"), F.col("depth").alias("more"))
        raised = materialize(
            rising.join(above, F.col("top") == F.col("of")).select(
                "id", "reply_to", F.col("further").alias("top"), (F.col("depth") + F.col("more")).alias("depth"), "more"
            )
        )
        settled = settled.unionByName(raised.filter("more = 0").drop("more"))
        rising = raised.filter("more > 0").drop("more")
        up = settled.unionByName(rising)
    found = up.withColumnRenamed("id", "of").join(parsed.select("id", "sent", "body"), F.col("id") == F.col("of"))
    return found.select(
        F.col("id").alias(id_column), F.col("top").alias("conversation_id"), "reply_to", "depth", "sent", "body"
    ).orderBy("conversation_id", "depth", "sent", id_column)
