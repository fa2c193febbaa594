"""Every corpus operator on small tables with odd rows: nulls, repeats, ties, very long texts, clashing columns.

All texts are made up for the tests.
"""

import glob
import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tailpipe.llm import fingerprints, mixing, packing, quotations, url_filter
from tailpipe.llm.components import components
from tailpipe.llm.nearest import nearest_neighbours
from tailpipe.llm.ngram_join import near_duplicates
from tailpipe.llm.token_counts import token_counts
from tailpipe.llm.tokenizing import TextEncoder, Vocabulary
from tailpipe.llm.toxicity import Lexicon, fold, labelled_texts, learn, score
from tailpipe.llm.training_order import permute, read_from, training_shards

DOCUMENTS = "doc_id bigint, text string, source string, n bigint, size string, token string"


def words(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeéß", k=rng.randint(1, 6))) for _ in range(n))


def odd_documents():
    base = words(1, 120)
    edited = " ".join(w if i not in (30, 90) else "changed" for i, w in enumerate(base.split(" ")))
    texts = [None, "", "   ", "one", "one", "Two  words", base, base.replace("a", "A"), edited, words(2, 120), words(3, 30_000)]
    texts += [words(4, 6000), "x" * 50_000, "<|endoftext|> inside a text", "tabs\tand\nlines \n end "]
    return [(i, t, [None, "b", "a", "ü"][i % 4], 7, "clash", None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(odd_documents(), DOCUMENTS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)


def vocabulary(name):
    return Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_remembered_words_give_the_librarys_ids(name):
    rng = random.Random(5)
    parts = [" ", "  ", "\n", "\t", "a", "b.", "é", "é", "<|endoftext|>", "'s", "22", "Σ", "ΑΣ", "日本", "\0", "İ", " "]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)] + [words(9, 500)]
    fast, plain = TextEncoder(vocabulary(name)), TextEncoder(vocabulary(name), remember=False)
    assert [fast.ids(t) for t in texts] == [plain.ids(t) for t in texts]


def test_token_counts_and_their_cache(spark, documents, empty, scratch):
    v = vocabulary("byte_bpe_50k.json")
    plain = TextEncoder(v, remember=False)
    expected = sorted((i, len((t or "").encode()), plain.count(t)) for i, t, *_ in odd_documents())
    for _ in range(2):
        assert sorted(map(tuple, token_counts(documents, v, scratch).collect())) == expected
    stored = spark.read.parquet(os.path.join(scratch, f"tokenizer={v.digest}"))
    assert stored.count() == len({t or "" for _, t, *_ in odd_documents()})
    assert token_counts(empty, v, scratch).count() == 0


def test_packing_places_every_token_once(documents, empty):
    v = vocabulary("word_bpe_49k.json")
    pieces = packing.pack(documents.unionByName(documents.filter("doc_id = 9")), v, capacity=256).collect()
    encoder = TextEncoder(v)
    for i, text, *_ in odd_documents():
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        n, copies = encoder.count(text) + 1, 2 if i == 9 else 1
        assert sorted(x for p in own for x in range(p.start, p.start + p.length)) == sorted(list(range(n)) * copies)
        assert {p.doc_tokens for p in own} == {n}
        ids = encoder.ids(text) + (1).to_bytes(4, "little")
        assert all(p.ids_crc32 == zlib.crc32(ids[4 * p.start : 4 * (p.start + p.length)]) for p in own)
    by_sequence = itertools.groupby(sorted(pieces, key=lambda p: (p.sequence_id, p.offset)), key=lambda p: p.sequence_id)
    for _, placed in by_sequence:
        at = 0
        for p in placed:
            assert p.offset == at
            at += p.length
        assert at <= 256
    assert packing.pack(empty, v).count() == 0


def test_equal_rows_without_an_id_share_no_group(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 50)
    rows = spark.createDataFrame([(None, "one and the same text")] * 3000, "doc_id bigint, text string")
    pieces = packing.pack(rows, vocabulary("word_bpe_49k.json"), capacity=64).toPandas()
    assert len(pieces) == 3000 and pieces.groupby("sequence_id").length.sum().max() <= 64
    # A group numbers its sequences by its own remainder of 60.
    assert (pieces.groupby(pieces.sequence_id % 60).size() < 120).all()


def test_differencing_beats_chance_and_keeps_all():
    sizes = [random.Random(i).randint(1, 500) for i in range(900)]
    windows = packing.pack_group(sizes, 2048)
    assert sorted(i for w in windows for i in w) == list(range(900))
    assert len(windows) <= -(-sum(sizes) // 2048) + 2


def test_mix_meets_its_targets(spark, documents, empty):
    rng = random.Random(3)
    rows = [(i, " ".join("w" * rng.randint(1, 300)), ["a", "b", "c", None][rng.choice([0, 0, 0, 1, 2, 3])]) for i in range(9000)]
    found = mixing.mix(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).toPandas()
    assert (found.taken <= 2 * found["size"]).all() and (found.taken % found["size"] == 0).all()
    sums = found.groupby("source", dropna=False).agg(target=("target", "first"), taken=("taken", "sum"))
    assert abs(sums.target.sum() / found["size"].sum() - 1.5) < 1e-9
    assert (abs(sums.taken - sums.target) < 0.001 * sums.target).all()
    first, again = (sorted(map(str, mixing.mix(documents).collect())) for _ in range(2))
    assert first == again and len(first) == len(odd_documents())
    assert mixing.mix(empty).count() == 0


def test_targets_equal_a_plain_loop(spark):
    """Sources are filled by weight; what one cannot give goes to the others until none is above its limit."""
    sizes = {"a": 100, "b": 4000, "c": 900, "d": 10, None: 2500}
    weights = dict(zip(sizes, itertools.cycle((5, 2, 1))))
    left, open_, targets = 1.5 * sum(sizes.values()), set(sizes), {}
    while full := [s for s in open_ if left * weights[s] / sum(weights[o] for o in open_) > 2 * sizes[s]]:
        for s in full:
            targets[s] = 2 * sizes[s]
            left -= targets[s]
            open_.remove(s)
    targets |= {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")
    found = {r.source: r.target for r in mixing.source_targets(table, (5, 2, 1), 1.5, 2.0).collect()}
    assert found == pytest.approx(targets)


def test_toxicity_sees_through_disguise(spark, documents):
    lexicon = Lexicon({" clown ": 6.0, " lowe": 5.0}, frozenset({" clown fish "}))
    assert fold("The cl0wn, Сlown!") == " the clown clown "
    texts = {"a clown here": 1, "a cl0wn here": 1, "loweisch words": 1, "the clown fish swims": 0, "all is well": 0, None: 0}
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r.text: int(r.score > 0.5) for r in score(df, lexicon).collect()} == texts
    scored = score(documents, Lexicon({}))
    assert scored.count() == len(odd_documents()) and scored.columns == [*documents.columns, "score"]


def test_learned_lexicon_on_held_out_texts(spark):
    """The insults are invented words."""
    rng = random.Random(1)
    rows = [(f"{words(i, 40)} {rng.choice(['grobnik', 'schnorpf']) if i % 5 == 0 else 'kind'} {words(-i, 20)}", int(i % 5 == 0)) for i in range(900)]
    df = spark.createDataFrame(rows, "text string, toxic int")
    lexicon = learn(df.limit(600))
    right = [int(r.score >= 0.7) == r.toxic for r in score(df, lexicon).collect()]
    assert sum(right) / len(right) > 0.98
    assert learn(df.limit(0)).weights == {}


def test_near_duplicates_equal_brute_force(spark, documents, empty):
    rng = random.Random(8)
    texts = [t for _, t, *_ in odd_documents()]
    for i in range(60):
        copied = words(100 + i // 12, 90).split(" ")
        for _ in range(rng.randint(0, 5)):
            copied[rng.randrange(90)] = "edit"
        texts.append(" ".join(copied))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in w]
        sets.append({tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    top = list(range(len(texts)))
    for _ in texts:
        for i, j in itertools.combinations(range(len(texts)), 2):
            shared = len(sets[i] & sets[j])
            if shared and 100 * shared >= 85 * len(sets[i] | sets[j]):
                top[i] = top[j] = min(top[i], top[j])
        if all(top[t] == t for t in top):
            break
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(df, words=4, percent=85).collect()}
    assert found == {i: (len(sets[i]), top[i]) for i in range(len(texts))}
    assert near_duplicates(empty).count() == 0


def test_components_of_a_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99)], "a bigint, b bigint")
    found = {r.node: r.component for r in components(chain).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {100: 99}


def test_nearest_neighbours_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(0)
    x = rng.standard_normal((800, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(900, None), (1000, [0.0] * 16), (1100, [float("nan")] * 16), (1200, [1.0]), (None, [1.0] * 16), (1300, [None] * 16)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = nearest_neighbours(df, F.col("vec_id") % 100 == 0).collect()
    hits = 0
    for q in range(0, 800, 100):
        distance = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        true = [int(i) for i in np.lexsort((np.arange(800), distance)) if i != q][:10]
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11)) and all(r.score == distance[r.vec_id] for r in own)
        hits += len({r.vec_id for r in own} & set(true))
    assert hits >= 72 and len(found) == 80
    assert nearest_neighbours(df.limit(0), F.lit(True)).count() == 0


def test_shards_hold_every_sequence_once(spark, documents, empty, scratch):
    v = vocabulary("byte_bpe_50k.json")
    assert all(sorted(permute(np.arange(n), n, 3)) == list(range(n)) for n in (1, 2, 5, 1000))
    shards = training_shards(documents, v, os.path.join(scratch, "a"), key=1, length=64, shard_sequences=100, file_shards=2)
    encoder, got = TextEncoder(v), {}
    for r in shards.collect():
        for k, (doc, start) in enumerate(zip(r.docs, r.starts)):
            got.setdefault(doc, {})[start] = np.frombuffer(bytes(r.tokens[128 * k : 128 * (k + 1)]), "<u2")
    for i, text, *_ in odd_documents():
        ids = np.concatenate([got[i][s] for s in sorted(got[i])])
        own = np.frombuffer(encoder.ids(text), np.uint32)
        assert (ids[: len(own)] == own).all() and (ids[len(own) :] == 50256).all() and len(ids) > len(own)
    n = sum(map(len, got.values()))
    assert [(r.first_slot, r.sequences) for r in shards.orderBy("shard").collect()] == [(s, min(100, n - s)) for s in range(0, n, 100)]
    # A later run resumes from the written files and opens only those from its slot on.
    written = spark.read.parquet(os.path.join(scratch, "a", "shards"))
    whole = [bytes(r.tokens) for r in read_from(written, 0, length=64).collect()]
    resumed = read_from(written, 450, length=64)
    assert [(r.slot, bytes(r.tokens)) for r in resumed.collect()] == list(enumerate(whole))[450:] and len(whole) == n
    opened = written.filter("ends_before > 450").select(F.input_file_name().alias("file")).distinct().count()
    assert opened == -(-n // 200) - 2 and "PartitionFilters: [isnotnull(ends_before" in resumed._jdf.queryExecution().toString()
    assert training_shards(empty, v, os.path.join(scratch, "b")).count() == 0


def test_tasks_write_and_read_one_shard_at_a_time(spark, documents, scratch):
    """Several shards in one row group or page would be held in memory together."""
    training_shards(documents, vocabulary("byte_bpe_50k.json"), scratch, length=16, shard_sequences=100, file_shards=8)
    files = [pq.ParquetFile(f).metadata for f in glob.glob(os.path.join(scratch, "shards", "*", "*.parquet"))]
    assert max(f.num_rows for f in files) > 1
    assert all(f.row_group(i).num_rows == 1 for f in files for i in range(f.num_row_groups))


def test_long_and_short_documents_share_batches(spark, documents, scratch):
    """Sequences stay with their documents, whether a batch holds many documents or a part of the table's."""
    v = vocabulary("byte_bpe_50k.json")
    shards = training_shards(documents.coalesce(1), v, scratch, length=4, width=4, shard_sequences=5000)
    encoder, expected = TextEncoder(v), {}
    for i, text, *_ in odd_documents():
        ids = list(np.frombuffer(encoder.ids(text), np.uint32))
        ids += [50256] * (4 - len(ids) % 4)
        expected |= {(i, s): ids[s : s + 4] for s in range(0, len(ids), 4)}
    got = [
        ((doc, start), np.frombuffer(bytes(r.tokens[16 * k : 16 * (k + 1)]), "<u4").tolist())
        for r in shards.collect()
        for k, (doc, start) in enumerate(zip(r.docs, r.starts))
    ]
    assert len(got) == len(expected) > 3 * 2048 and dict(got) == expected


def test_urls(spark):
    rules = [url_filter.ListedRule("allow", "com"), url_filter.ListedRule("block", "a.com", "/en/"), url_filter.ListedRule("allow", "www.a.com", "/en/")]
    urls = {
        "http://x.A.com/en/1?q": ("x.a.com", "/en/1", "a.com/en/", "block"),
        "https://www.a.com/en/": ("www.a.com", "/en/", "www.a.com/en/", "allow"),
        "http://ba.com/en/": ("ba.com", "/en/", "com/", "allow"),
        "http://a.com": ("a.com", "", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    df = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id bigint, url string, host string")
    found = url_filter.judge_urls(df, rules, min_support=0.9).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in found] == list(urls.values())
    assert url_filter.judge_urls(df.limit(0), rules).count() == 0


def test_learned_url_rules_decide_and_are_pruned(spark):
    """Made-up addresses: a listed rule allows a.com, and pages of other hosts under /shop/ are judged alike by what was learned."""
    parts = [["host0:a", "path1:shop"], ["host0:a", "path1:shop", "path2:x"], ["host0:b", "path1:spam"], ["host0:a", "path1:spam"]]
    examples = [(p, "block" if "path1:spam" in p else "allow") for p in parts for _ in range(10)] + [(["host0:b", "path1:shop"], "block")]
    mined = url_filter.mine_rules(spark.createDataFrame(examples, "parts array<string>, verdict string"), min_support=0.01, min_confidence=0.6)
    counted = {}
    for size in range(1, 4):
        for chosen in {c for p, _ in examples for c in itertools.combinations(sorted(p), size)}:
            fitting = [v for p, v in examples if set(chosen) <= set(p)]
            for verdict in ("allow", "block"):
                confidence = fitting.count(verdict) / len(fitting)
                if confidence >= 0.6 and confidence > sum(v == verdict for _, v in examples) / len(examples):
                    counted[frozenset(chosen), verdict] = confidence
    kept = {k: c for k, c in counted.items() if not any(o[0] < k[0] and o[1] == k[1] and d >= c for o, d in counted.items())}
    assert {(p, v): round(c, 9) for p, v, c, _ in mined} == {k: round(c, 9) for k, c in kept.items()}
    with pytest.raises(ValueError):
        url_filter.mine_rules(spark.createDataFrame(examples, "parts array<string>, verdict string"), 0.01, 0.6, most_rules=1)
    urls = [f"http://{h}/{p}/{i}" for h, p in (("a.com", "shop"), ("b.net", "spam")) for i in range(20)] + ["http://c.org/spam/1", "http://c.org/shop/1"]
    rules = [url_filter.ListedRule("allow", "a.com"), url_filter.ListedRule("block", "b.net")]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    assert [r.verdict for r in url_filter.judge_urls(df, rules).orderBy("page_id").collect()][-2:] == ["block", "allow"]


def test_matching_equals_a_search_word_by_word():
    """The insults are invented words; exceptions shield what they name."""
    rng = random.Random(6)
    lexicon = Lexicon({" bad ": 2.0, " wors": 3.0, " vile ": 4.0}, frozenset({" bad luck ", " not vile "}))
    strength = lexicon.matcher()
    for _ in range(500):
        said = rng.choices(["bad", "b\u0430d", "luck", "worst", "worse", "vile", "not", "fine", "ｂａｄ", "wörs"], k=rng.randint(1, 12))
        folded, total = fold(" ".join(said)).split(), 0.0
        for i, word in enumerate(folded):
            before, after = folded[i - 1] if i else "", folded[i + 1] if i + 1 < len(folded) else ""
            total += 2.0 * (word == "bad" and after != "luck") + 3.0 * word.startswith("wors") + 4.0 * (word == "vile" and before != "not")
        assert strength(" ".join(said)) == pytest.approx(total / np.log2(9 + len(folded)))


def test_labelled_texts_are_fetched_once(spark, documents):
    labels = spark.createDataFrame([(3, 1), (4, 0), (6, 0), (7, None), (8, 2), (99, 1), (None, 1), (0, 1)], "doc_id bigint, toxic int")
    found = labelled_texts(documents.unionByName(documents.filter("doc_id = 6")).drop("token"), labels).distinct().collect()
    texts = {i: t or "" for i, t, *_ in odd_documents()}
    assert sorted((r.text, r.toxic) for r in found) == sorted([(texts[3], 1), (texts[6], 0), ("", 1)])


def test_own_lines_that_end_like_an_introduction_stay(spark):
    """An invented message."""
    text = "As my grandmother wrote:\nbring an umbrella.\n\nAnn wrote:\n\n> Rain?\nYes.\nBob wrote:"
    body = quotations.link_quotations(spark.createDataFrame([(1, 1, text)], "message_id bigint, sent bigint, text string")).first().body
    assert [line for line in body.split("\n") if line] == ["As my grandmother wrote:", "bring an umbrella.", "Yes.", "Bob wrote:"]


def test_quotations(spark):
    """An invented exchange; the last message quotes a text that nobody sent."""
    mails = [
        (1, 1, "Shall we meet?"), (2, 2, "Yes.\n> Shall  we meet?"), (3, 3, "When?\n> Yes.\n>> Shall we meet?"),
        (4, 4, "No.\nAnn wrote:\n> shall we meet?"), (5, 5, None), (6, 6, "What?\n> Never written"), (7, 0, "Early\n> When?"),
    ]
    df = spark.createDataFrame(mails, "message_id bigint, sent bigint, text string")
    found = {r.message_id: (r.conversation_id, r.reply_to, r.depth, r.body) for r in quotations.link_quotations(df).collect()}
    assert found == {
        1: (1, None, 0, "Shall we meet?"), 2: (1, 1, 1, "Yes."), 3: (1, 2, 2, "When?"), 4: (1, 1, 1, "No."),
        5: (5, None, 0, ""), 6: (6, None, 0, "What?"), 7: (7, None, 0, "Early"),
    }


def test_nested_quotations_tell_equal_answers_apart(spark):
    """Two invented exchanges with the same answer; the last replies leave out the deepest quotation."""
    mails = []
    for first, topic in ((0, "tea"), (10, "coffee")):
        mails += [
            (first, 1, f"More {topic}?"), (first + 1, 2, f"How much {topic}?\n> More {topic}?"),
            (first + 2, 3, f"A cup.\n> How much {topic}?\n>> More {topic}?"),
            (first + 3, 4, f"Here.\n> A cup.\n>> How much {topic}?"),
        ]
    df = spark.createDataFrame(mails, "message_id bigint, sent bigint, text string")
    found = {r.message_id: r.reply_to for r in quotations.link_quotations(df).collect()}
    assert found == {0: None, 1: 0, 2: 1, 3: 2, 10: None, 11: 10, 12: 11, 13: 12}


def test_partial_quotations(spark):
    """An invented exchange: trimmed, interleaved and rewrapped quotations, and one of a text that nobody sent."""
    mails = [
        (1, 1, "Hi,\nthe hall is free.\nShall we take it?\n\nWho brings\nthe chairs?"), (2, 2, "Hi,\nthe lift is broken.\nWho can help?"),
        (3, 3, "Yes.\n> Shall we take it?"), (4, 4, "> Hi,\n> the lift is broken.\nAgain?\n> Who can help?\nI can."),
        (5, 5, "I do.\n> Who brings the chairs?"), (6, 6, "Good.\n> Hi,\n> the hall is free."), (7, 7, "No.\n> Hi,\n> never\n> written"),
        (8, 8, "Thanks.\n> I can.\n>> Who can help?"),
    ]
    df = spark.createDataFrame(mails, "message_id bigint, sent bigint, text string")
    found = {r.message_id: r.reply_to for r in quotations.link_quotations(df).collect()}
    assert found == {1: None, 2: None, 3: 1, 4: 2, 5: 1, 6: 1, 7: None, 8: 4}


def test_fingerprints(spark, documents, empty):
    found = {r.doc_id: r for r in fingerprints.compare_with_edits(documents).collect()}
    texts = {i: t or "" for i, t, *_ in odd_documents()}
    assert {i: r.n_chars for i, r in found.items()} == {i: len(t) for i, t in texts.items()}
    assert found[6].fingerprint == found[7].fingerprint != found[8].fingerprint
    assert found[7].near_next == 1.0 and found[9].near_next < found[8].near_next
    assert fingerprints.compare_with_edits(empty).count() == 0
    whole, part = fingerprints.sketch(F.lit(words(1, 4000))), fingerprints.sketch(F.lit(words(1, 4000)[:6000]))
    row = spark.range(1).select(
        fingerprints.distinct_shingles(whole).alias("n"), fingerprints.containment(part, whole).alias("inside"),
        (fingerprints.merge(whole, part) == whole).alias("merged"),
    ).first()
    assert 2600 < row.n < 5600 and row.inside > 0.6 and row.merged


def test_likeness_is_near_the_exact_one(documents, spark):
    near = " ".join("new" if i % 100 == 7 else w for i, w in enumerate(words(3, 30_000).split(" ")))
    texts = {i: t or "" for i, t, *_ in odd_documents()} | {100: near, 101: words(3, 30_000)}
    df = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")

    def shingles(text):
        found = [w for w in re.split(r"[\x20\x09-\x0D]+", text.lower()) if w]
        return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()

    def alike(a, b):
        a, b = shingles(a), shingles(b)
        return len(a & b) / len(a | b) if a | b else 1.0

    order = sorted(texts, reverse=True)
    following = dict(zip(order, [*order[1:], order[0]]))
    for r in fingerprints.compare_with_edits(df).collect():
        text, after = texts[r.doc_id], texts[following[r.doc_id]]
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert r.near_edited == pytest.approx(alike(text, edited), abs=0.12)
        assert r.near_next == pytest.approx(alike(text, after), abs=0.12)
