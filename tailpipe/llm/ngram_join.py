"""Near-duplicate documents by an exact Jaccard join over word n-grams.

Two documents are linked when their sets of n-grams are at least as similar as
the threshold. The join is a grouped prefix join (Bouros et al., 2012):

1. Every set is put in one order, frequent n-grams last. Similar sets then share
   an n-gram among the first few of each, their prefixes.
2. Sets with the same prefix and size are one group, so copies and most light
   edits of a text are a single entry from here on.
3. Groups that share an n-gram of their prefixes are compared by size and by a
   512-bit signature, which bounds from below how many n-grams two sets differ in.
4. Pairs that remain are expanded to their members, compared by signatures as
   long as their sets and then by their whole texts.

Steps 3 and 4 run twice. First each document is compared only with the closest
one before it, which connects nearly all of a group of near copies at the cost of
one pair a document. The second time all pairs count, but for those whose
documents are connected by then, so no connection is lost and the number of pairs
does not grow with the square of a group.

The order only decides speed: any order that all sets share gives the same
links. N-grams count as frequent if tasks meet them often; a bounded list of the
most frequent is sent to the tasks. Large blocks are cut into tiles of bounded
size, each compared with each.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf

from tailpipe.llm.components import components
from tailpipe.llm.shingles import shingle_set
from tailpipe.llm.workers import tidy
from tailpipe.plans.materialize import materialize

#: N-grams that may be sent to the tasks as frequent ones, 8 bytes each.
MOST_FREQUENT = 500_000
#: Occurrences from which an n-gram is put last.
FREQUENT = 30
#: N-grams counted together in a task.
COUNTED_TOGETHER = 4_000_000
TILE = 2_000
#: Bits of the filter that keeps documents without candidates out of the verification, 2 MB at most.
FILTER_BITS = 1 << 24


def _count_frequent(words: int):
    """N-grams that at least three documents of a stretch of the task share."""

    def counted(sets: list[np.ndarray]) -> pa.RecordBatch:
        """Empties ``sets`` and sorts in place, as the n-grams are most of what the task holds."""
        tokens = np.concatenate(sets)
        sets.clear()
        tokens.sort()
        # All but the first two of equal n-grams are like the one two places before.
        often, more = np.unique(tokens[2:][tokens[2:] == tokens[:-2]], return_counts=True)
        return pa.record_batch([pa.array(often.view(np.int64)), pa.array(more.astype(np.int64) + 2)], ["token", "n"])

    @tidy
    def run(batches):
        sets, held = [], 0
        for batch in batches:
            for text in batch.column("text"):
                sets.append(shingle_set(text.as_py(), words))
                held += len(sets[-1])
                if held >= COUNTED_TOGETHER:
                    yield counted(sets)
                    held = 0
        if sets:
            yield counted(sets)

    return run


def _folded(signature: np.ndarray, length: int) -> np.ndarray:
    """A signature's bytes folded to ``length``, as if it had been made with so many."""
    while len(signature) > length:
        half = len(signature) // 2
        signature = signature[:half] ^ signature[half:]
    return signature


def _signature(tokens: np.ndarray) -> np.ndarray:
    """For each of at least as many places as tokens, whether an odd number of tokens fall there.

    Two sets differ in at least as many tokens as their signatures differ in bits.
    """
    places = 1 << max(9, (len(tokens) - 1).bit_length())
    odd = np.bincount((tokens & np.uint64(places - 1)).astype(np.int64), minlength=places) & 1
    return np.packbits(odd.astype(np.uint8))


def _describe(words: int, percent: int, frequent: np.ndarray):
    """Size, digest, prefix and signatures of each document's set."""

    def is_frequent(tokens: np.ndarray) -> np.ndarray:
        if not len(frequent):
            return np.zeros(len(tokens), bool)
        return frequent[np.minimum(np.searchsorted(frequent, tokens), len(frequent) - 1)] == tokens

    @tidy
    def run(batches):
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text")):
                tokens = shingle_set(text.as_py(), words)
                n = len(tokens)
                length = n - -(-percent * n // 100) + 1 if n else 0
                rare = tokens[: 2 * length]
                rare = rare[~is_frequent(rare)]
                if len(rare) < length:
                    last = is_frequent(tokens)
                    rare = np.concatenate([tokens[~last], tokens[last]])
                detail = _signature(tokens)
                signature = _folded(detail, 64).view(np.int64)
                prefix = rare[:length]
                same = hashlib.blake2b(tokens.tobytes(), digest_size=16).digest()
                start = hashlib.blake2b(prefix.tobytes() + n.to_bytes(8, "little"), digest_size=16).digest()
                rows.append((doc, n, same, start, prefix.view(np.int64), signature, detail.tobytes()))
            columns = list(zip(*rows)) or [[]] * 7
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            yield pa.record_batch(
                [pa.array(list(c), k) for c, k in zip(columns, kinds)],
                ["doc", "n", "same", "start", "prefix", "signature", "detail"],
            )

    return run


@tidy
def _shared(batches):
    """Of entries sorted by n-gram, those whose n-gram others have too, with the tile each belongs to."""
    held, before, at = None, None, 0
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if held is not None:
            table = pa.concat_tables([held, table])
        token = table["token"].to_numpy()
        same = token[1:] == token[:-1]
        # The last row waits for the next batch, which may continue its n-gram.
        starts = np.flatnonzero(np.concatenate(([True], ~same)))
        rank = np.arange(len(token)) - np.repeat(starts, np.diff(np.append(starts, len(token))))
        if before is not None and token[0] == before:
            rank[: starts[1] if len(starts) > 1 else len(token)] += at
        joined = np.concatenate((same, [False])) | (rank > 0)
        keep = joined[:-1].nonzero()[0]
        out = table.take(pa.array(keep)).append_column("tile", pa.array(rank[keep] // TILE, pa.int64()))
        if len(out):
            yield from out.combine_chunks().to_batches()
        held, before, at = table.slice(len(token) - 1), token[-1], int(rank[-1])
    if held is not None and at > 0:
        yield from held.append_column("tile", pa.array([at // TILE], pa.int64())).combine_chunks().to_batches()


def _pairs(percent: int, nearest: bool):
    """Pairs of entries in one block that sizes and signatures allow to be similar.

    Entries whose documents are all in one component already are not compared
    again. With ``nearest``, each entry gives one pair at most: the closest of
    those with a smaller id.
    """

    def compare(block, tile, cross, n, ids, slack, least, largest, signature) -> np.ndarray:
        """Rows are sorted by block, then size; each is compared with those after it in its block."""
        found, left, step = [np.empty((3, 0), np.int64)], np.arange(len(n)), 1
        closest, partner = np.full(len(n), np.iinfo(np.int64).max), np.zeros(len(n), np.int64)
        while left.size:
            left = left[left + step < len(n)]
            other = left + step
            # Sizes rise within a block, so a row that meets too large a set is done.
            going = (block[left] == block[other]).all(axis=1) & (100 * n[left] >= percent * n[other])
            left, other = left[going], other[going]
            joined = np.maximum(largest[left], largest[other]) == np.minimum(least[left], least[other])
            met = (~cross[left] | (tile[left] != tile[other])) & ~joined
            a, b = left[met], other[met]
            apart = np.bitwise_count(signature[a] ^ signature[b]).sum(axis=1, dtype=np.int64) - slack[a] - slack[b]
            near = apart * (100 + percent) <= (100 - percent) * (n[a] + n[b])
            a, b, apart = a[near], b[near], 10_000 * apart[near] // (n[a] + n[b])[near]
            if nearest:
                for later, earlier in ((a, b), (b, a)):
                    closer = (ids[later] > ids[earlier]) & (apart < closest[later])
                    closest[later[closer]], partner[later[closer]] = apart[closer], ids[earlier[closer]]
            else:
                found.append(np.stack([np.minimum(ids[a], ids[b]), np.maximum(ids[a], ids[b]), apart]))
            step += 1
        has = closest < np.iinfo(np.int64).max
        found.append(np.stack([partner[has], ids[has], closest[has]]))
        return np.concatenate(found, axis=1)

    def distinct(pairs: list[np.ndarray]) -> np.ndarray:
        """Each pair once, or the closest one of each larger id."""
        a, b, apart = np.concatenate(pairs, axis=1)
        order = np.lexsort((a, apart, b) if nearest else (apart, a, b))
        a, b, apart = a[order], b[order], apart[order]
        new = b[1:] != b[:-1] if nearest else (b[1:] != b[:-1]) | (a[1:] != a[:-1])
        return np.stack([a, b, apart])[:, np.concatenate(([True], new))[: len(a)]]

    @tidy
    def run(batches):
        held, pairs, many = None, [], 0
        for batch in _with_end(batches):
            if batch is not None:
                table = pa.Table.from_batches([batch])
                table = table if held is None else pa.concat_tables([held, table])
                block = np.stack([table[c].to_numpy() for c in ("token", "low", "high")], axis=1)
                # The last block may go on in the next batch.
                end = int(np.flatnonzero((block != block[-1]).any(axis=1)).max(initial=-1)) + 1
                held, table = table.slice(end), table.slice(0, end)
            else:
                table, held = held, None
            if table is not None and len(table):
                block = np.stack([table[c].to_numpy() for c in ("token", "low", "high")], axis=1)
                # Unsigned, because the bits of negative numbers are counted after dropping the sign.
                signature = table["signature"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(table), -1)
                columns = [table[c].to_numpy() for c in ("n", "id", "slack", "least", "largest")]
                pairs.append(compare(block, table["tile"].to_numpy(), block[:, 1] != block[:, 2], *columns, signature))
                many += pairs[-1].shape[1]
            if pairs and (many > 1_000_000 or batch is None):
                yield pa.record_batch([pa.array(c) for c in distinct(pairs)], ["a", "b", "apart"])
                pairs, many = [], 0

    return run


def _with_end(batches):
    yield from batches
    yield None


def _not_far(percent: int):
    """Pairs whose long signatures allow them to be similar."""

    @tidy
    def run(batches):
        for batch in batches:
            near = []
            for x, y in zip(batch.column("detail_a"), batch.column("detail_b")):
                x, y = np.frombuffer(x.as_buffer(), np.uint8), np.frombuffer(y.as_buffer(), np.uint8)
                length = min(len(x), len(y))
                differ = _folded(x, length) ^ _folded(y, length)
                near.append(int(np.bitwise_count(differ.view(np.uint64)).sum(dtype=np.int64)))
            both = batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()
            keep = pa.array(np.array(near, np.int64) * (100 + percent) <= (100 - percent) * both)
            yield pa.record_batch([batch.column("a").filter(keep), batch.column("b").filter(keep)], ["a", "b"])

    return run


def _verify(words: int, percent: int):
    @tidy
    def run(batches):
        known: dict[int, np.ndarray] = {}

        def tokens(doc, text):
            # Neighbouring pairs share documents. Texts, not only ids, tell them apart.
            key = (doc, hash(text))
            if key not in known:
                if len(known) >= 64:
                    known.pop(next(iter(known)))
                known[key] = shingle_set(text, words)
            return known[key]

        for batch in batches:
            a, b = batch.column("a").to_pylist(), batch.column("b").to_pylist()
            linked = []
            for i, (x, y) in enumerate(zip(batch.column("text_a"), batch.column("text_b"))):
                left, right = tokens(a[i], x.as_py()), tokens(b[i], y.as_py())
                shared = len(np.intersect1d(left, right, assume_unique=True))
                if shared and 100 * shared >= percent * (len(left) + len(right) - shared):
                    linked.append(i)
            yield pa.record_batch([pa.array([a[i] for i in linked], pa.int64()), pa.array([b[i] for i in linked], pa.int64())], ["a", "b"])

    return run


def _apart(a: Column, b: Column) -> Column:
    """Bits in which two signatures differ."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)


def _may_be_in(ids: DataFrame):
    """A test that holds for every id in ``ids`` and for few others while they are few; of fixed size."""
    place = F.pmod(F.xxhash64("doc"), F.lit(FILTER_BITS))
    taken = ids.select(place.alias("place")).distinct().toArrow()["place"].to_numpy()
    bits = np.zeros(FILTER_BITS, bool)
    bits[taken] = True
    packed = np.packbits(bits)

    @pandas_udf("boolean")
    def test(places: pd.Series) -> pd.Series:
        at = places.to_numpy()
        return pd.Series((packed[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1)

    return lambda doc: test(F.pmod(F.xxhash64(doc), F.lit(FILTER_BITS)))


def _tiled(entries: DataFrame) -> DataFrame:
    """Give each entry the pairs of tiles in which its block compares it."""
    large = entries.filter(F.col("tile") > 0).groupBy(F.col("token").alias("of")).agg(F.max("tile").alias("last"))
    pair = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("last", F.lit(0))))
    return (
        entries.join(large, F.col("token") == F.col("of"), "left")
        .select("token", "id", "tile", pair.alias("other"))
        .withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")})
        .drop("other")
    )


def _grouped(sets: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Group sets by prefix and size.

    Returns the members (one document for each distinct set, with the ``id`` of
    its group), the blocks of groups that share an n-gram of their prefixes and
    the blocks of members of one group.
    """
    sets = sets.filter(F.col("n") > 0)
    classes = sets.groupBy("same").agg(F.min("doc").alias("doc"), *(F.first(c).alias(c) for c in ("n", "start", "signature")))
    lead = sets.groupBy(F.col("start").alias("of")).agg(F.min("doc").alias("id"), F.count_distinct("same").alias("sets"))
    members = materialize(
        classes.join(lead, F.col("start") == F.col("of")).select("id", "doc", "n", "signature", "sets")
    )
    # Prefixes are most of the data, so they move on their own: once to their group, once to their n-grams.
    prefixes = sets.groupBy("start").agg(F.min("doc").alias("id"), F.first("prefix").alias("prefix"))
    entries = prefixes.select(F.explode("prefix").alias("token"), "id")
    shared = entries.repartition("token").sortWithinPartitions("token").mapInArrow(_shared, "token bigint, id bigint, tile bigint")
    within = members.filter("sets > 1").select(
        F.col("id").alias("token"), F.col("doc").alias("id"), F.pmod(F.xxhash64("doc"), F.ceil(F.col("sets") / TILE)).alias("tile")
    )
    return members, _tiled(materialize(shared)), _tiled(within)


def _compared(blocks: DataFrame, rows: DataFrame, percent: int, nearest: bool = False) -> DataFrame:
    """Pairs within ``blocks`` of ``rows`` that may be similar."""
    order = ["token", "low", "high", "n"]
    blocks = blocks.join(rows, "id").select(*order, "id", "tile", "slack", "least", "largest", "signature")
    blocks = blocks.repartition("token", "low", "high").sortWithinPartitions(*order)
    return blocks.mapInArrow(_pairs(percent, nearest), "a bigint, b bigint, apart bigint")


def _nearest_pairs(members: DataFrame, between: DataFrame, within: DataFrame, percent: int) -> DataFrame:
    """For each document, the closest one with a smaller id among those that it meets."""
    doc, none = F.col("doc"), F.lit(0).cast("long")
    rows = members.select(doc.alias("id"), "n", "signature", none.alias("slack"), doc.alias("least"), doc.alias("largest"))
    found = _compared(between.unionByName(within), rows, percent, nearest=True)
    return found.groupBy("b").agg(F.min(F.struct("apart", "a")).alias("first")).select("first.a", "b")


def _pairs_apart(members: DataFrame, between: DataFrame, within: DataFrame, reached: DataFrame, percent: int) -> DataFrame:
    """All pairs of documents in different components that may be similar."""
    members = materialize(
        members.join(reached, F.col("doc") == F.col("node"), "left").select(
            "id", "doc", "n", "signature", "sets", F.coalesce("component", "doc").alias("component")
        )
    )
    first = members.filter(F.col("id") == F.col("doc")).select("id", "n", "signature")
    spread = (
        members.filter("sets > 1")
        .join(first.select(F.col("id").alias("of"), F.col("signature").alias("leading")), F.col("id") == F.col("of"))
        .groupBy("of")
        .agg(
            F.max(_apart(F.col("signature"), F.col("leading"))).alias("slack"),
            F.min("component").alias("least"), F.max("component").alias("largest"),
        )
    )
    alone = members.filter("sets = 1").select(
        "id", "n", "signature", F.lit(0).cast("long").alias("slack"), F.col("component").alias("least"), F.col("component").alias("largest")
    )
    several = first.join(spread, F.col("id") == F.col("of")).select("id", "n", "signature", F.col("slack").cast("long"), "least", "largest")
    rows = members.select(
        F.col("doc").alias("id"), "n", "signature", F.lit(0).cast("long").alias("slack"),
        F.col("component").alias("least"), F.col("component").alias("largest"),
    )
    sides = [
        members.select(
            F.col("id").alias(of), F.col("doc").alias(name),
            *(F.col(c).alias(f"{c}_{name}") for c in ("n", "signature", "component")),
        )
        for of, name in (("a", "x"), ("b", "y"))
    ]
    possible = _apart(F.col("signature_x"), F.col("signature_y")) * (100 + percent) <= (100 - percent) * (F.col("n_x") + F.col("n_y"))
    groups = _compared(between, alone.unionByName(several), percent).select("a", "b").distinct()
    expanded = groups.join(sides[0], "a").join(sides[1], "b").filter(possible & (F.col("component_x") != F.col("component_y")))
    pairs = expanded.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
    return pairs.unionByName(_compared(within, rows, percent).select("a", "b")).distinct()


def _with_both(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """Pairs with the columns of both documents, named ``..._a`` and ``..._b``."""
    used = rows.filter(_may_be_in(pairs.select(F.explode(F.array("a", "b")).alias("doc")))(F.col("doc")))
    for side in ("b", "a"):
        columns = [F.col(c).alias(side if c == "doc" else f"{c}_{side}") for c in rows.columns]
        pairs = pairs.join(used.select(*columns), side)
    return pairs


def linked_components(texts: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """Components (``node``, ``component``) of the documents whose whole texts are similar."""
    members, between, within = _grouped(sets)

    def links(pairs: DataFrame) -> DataFrame:
        details = _with_both(materialize(pairs), sets.select("doc", "n", "detail"))
        near = materialize(details.mapInArrow(_not_far(percent), "a bigint, b bigint").distinct())
        with_texts = _with_both(near, texts).select("a", "b", "text_a", "text_b")
        return materialize(with_texts.mapInArrow(_verify(words, percent), "a bigint, b bigint"))

    found = links(_nearest_pairs(members, between, within, percent))
    rest = _pairs_apart(members, between, within, components(found), percent)
    return components(found.unionByName(links(rest)))


def near_duplicates(
    documents: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Components of documents linked by similar sets of n-grams.

    Sets are linked if their intersection has at least ``percent`` hundredths of
    their union. N-grams are runs of ``words`` words between ASCII white space,
    with A-Z in lower case; a shorter text is one n-gram. Returns ``id_column``,
    ``n_shingles`` and ``component_id``, the smallest id that links reach.

    Null and empty texts have no n-grams and are linked with nothing. Rows
    without an id are left out. Rows that share an id have a row each and are
    linked by their own text only. Other columns are ignored.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("doc"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    texts = texts.filter(F.col("doc").isNotNull())
    often = (
        texts.select("text").mapInArrow(_count_frequent(words), "token bigint, n bigint")
        .groupBy("token").agg(F.sum("n").alias("n")).filter(F.col("n") >= FREQUENT)
        .orderBy(F.desc("n"), "token").limit(MOST_FREQUENT).select("token").toArrow()
    )
    frequent = np.sort(often["token"].to_numpy().view(np.uint64))
    sets = materialize(
        texts.mapInArrow(
            _describe(words, percent, frequent),
            "doc bigint, n bigint, same binary, start binary, prefix array<bigint>, signature array<bigint>, detail binary",
        )
    )
    reached = linked_components(texts, sets, words, percent)
    classes = sets.filter(F.col("n") > 0).groupBy(F.col("same").alias("of")).agg(F.min("doc").alias("first"))
    classes = classes.join(reached, F.col("first") == F.col("node"), "left").select(
        "of", F.coalesce("component", "first").alias("component_id")
    )
    return (
        sets.select("doc", "n", "same")
        .join(classes, F.col("same") == F.col("of"), "left")
        .select(F.col("doc").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc").alias("component_id"))
    )
