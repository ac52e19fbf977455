"""Training-data operators on small made-up rows, against brute force."""

import functools
import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from panelsmith.llm import mixing, near_dups, ngram_lm, packing, quality, sharding, simple8b, token_files
from panelsmith.llm import draws, tokens, topk_index, vector_dups
from panelsmith.llm.components import connected_components
from panelsmith.llm.text import runs, shingle_set, spread, words
from panelsmith.llm.tokens import TextEncoder, tokenizer_content

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, row string"


def prose(seed, n):
    """Invented words."""
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(n))


def documents():
    """Made-up texts: missing, empty, repeated, very long, copies, edited copies
    and a passage that two documents share."""
    base, shared = prose(1, 200), prose(2, 80)
    texts = [base, base, base + " end", None, "", " \n", "one two", "One  two", prose(3, 30_000), "x" * 50_000]
    texts += [prose(4, 100) + " " + shared, prose(5, 120) + " " + shared + " " + prose(6, 40)]
    texts += [prose(seed, 150) for seed in range(10, 40)]
    rows = [(i, text, "en", [None, "a", "b"][i % 3], None if text is None else len(text), "own") for i, text in enumerate(texts)]
    return [*rows, rows[0], (None, prose(7, 60), None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA).repartition(3).cache()


def test_word_rules():
    assert words("Äb C  D\x1cE\n") == ["Äb c".encode(), b"d\x1ce"]
    assert words(None) == words(" \t") == []
    assert len(shingle_set("a b")) == 1 and len(shingle_set("a b c d e f")) == 2 and len(shingle_set("")) == 0


def test_shards_are_exact_and_uniform(spark, docs):
    placed = sharding.shuffle_into_shards(docs.withColumn("shard", F.lit("clash")), 5).collect()
    sizes = Counter(r["shard"] for r in placed)
    assert len(placed) == docs.count() and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r["slot"] for r in placed if r["shard"] == shard) == list(range(size))
    assert sharding.shuffle_into_shards(docs.limit(0), 5).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_split_texts_encode_as_whole_ones(name):
    content = tokenizer_content(None, name)
    plain = Tokenizer.from_str(content)
    texts = ["a <|endoftext|> b", "a<|endoftext|>b", "<|endoftext|>", " <|endoftext|>  <|endoftext|>\n<|startoftext|>", "a  b", "a   b \n \n c", " x", "\n\nA b", "don't  's we'll.'s", "a.b,c\nD\n\nE  f", "é. é ́x", "<|endoftext|> a",
             "漢字 仮名,x", "ΣΑΣ Σ.", "", " ", "a ", "tab\t x\ty", "a \x85b\x1c c", "A**B ##c\n\n\nd", "a  b"]
    for text, ids in zip(texts, TextEncoder(content).encode(texts), strict=True):
        assert plain.encode(text, add_special_tokens=False).ids == ids.tolist(), text


def test_encoder_remembers_pieces_in_use(monkeypatch):
    monkeypatch.setattr(tokens, "_MOST_PIECES", 3)
    content = tokenizer_content(None, "byte_bpe_50k.json")
    encoder, plain = TextEncoder(content), Tokenizer.from_str(content)
    for text in ["a b c d e", "a b x", "a y z", "a b c d", "q r s t a b"]:
        assert encoder.encode([text])[0].tolist() == plain.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_before_stops_are_encoded_once(name):
    content = tokenizer_content(None, name)
    encoder, plain = TextEncoder(content), Tokenizer.from_str(content)
    text = "one two, two. two one, one."
    assert encoder.encode([text])[0].tolist() == plain.encode(text, add_special_tokens=False).ids
    assert set(encoder._known) == {"one", " two", " one", ",", "."}
    text = "a |b | c| two|one || x.|,y |"  # new pieces with the character that parts them
    assert encoder.encode([text])[0].tolist() == plain.encode(text, add_special_tokens=False).ids


def test_packing_fills_sequences_without_gaps(docs):
    tokenizer = tokenizer_content(None, "byte_bpe_50k.json")
    pieces = packing.token_pieces(docs, tokenizer, 128, keep_ids=True)
    placed = packing.pack_pieces(pieces, 128).collect()
    sequences = {}
    for r in placed:
        assert zlib.crc32(np.array(r["ids"], "<u4").tobytes()) == r["ids_crc32"] and len(r["ids"]) == r["length"]
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        parts.sort()
        assert [offset for offset, _ in parts] == np.cumsum([0] + [n for _, n in parts])[:-1].tolist()
        assert sum(n for _, n in parts) <= 128
    whole = Tokenizer.from_str(tokenizer).encode(documents()[8][1], add_special_tokens=False).ids + [0]
    found = sorted((r["start"], r["ids"]) for r in placed if r["doc_id"] == 8)
    assert [i for _, ids in found for i in ids] == whole
    # No two pieces of more than half a sequence share one.
    least = max(sum(r["length"] for r in placed) / 128, sum(r["length"] > 64 for r in placed))
    assert len(sequences) <= least + 2
    assert packing.pack_pieces(pieces.limit(0), 128).count() == 0


def test_pipeline_returns_whole_sequences(spark, docs):
    _, last = corpus_pipeline.STAGES[-1]
    sequences = {}
    for r in sorted(last(spark, docs, "").collect(), key=lambda r: r["offset"]):
        sequence = sequences.setdefault(r["sequence_id"], [])
        assert len(sequence) == r["offset"]
        sequence += r["ids"]
    plain = Tokenizer.from_str(tokenizer_content(None, "byte_bpe_50k.json"))
    want = Counter(i for r in documents() for i in [*plain.encode(r[1] or "", add_special_tokens=False).ids, 0])
    assert Counter(i for ids in sequences.values() for i in ids) == want
    assert max(map(len, sequences.values())) == packing.CAPACITY


def test_packing_plan_uses_every_piece_once():
    counts = np.random.default_rng(1).integers(0, 50, 129)
    counts[0] = 0
    used = Counter()
    for lengths, times in packing.plan_sequences(counts, 128):
        assert sum(lengths) <= 128
        used.update({n: times * lengths.count(n) for n in set(lengths)})
    assert all(used[n] == counts[n] for n in range(1, 129))


def test_word_aligned_coding_round_trip():
    rng = np.random.default_rng(2)
    for values in ([], [0], [2**64 - 1, 5, 2**60], rng.integers(0, 50_000, 10_001), np.zeros(9000), (2.0 ** (rng.random(5000) * 63)).astype(np.uint64)):
        values = np.array(values, np.uint64)
        assert (simple8b.decode(*simple8b.encode(values), len(values)) == values).all()


def test_token_files_keep_order_and_ids(spark, docs, workdir):
    tokenizer = tokenizer_content(None, "word_bpe_49k.json")
    token_files.write_token_files(docs, f"{workdir}/ids", tokenizer)
    rows = sorted(token_files.read_token_files(spark, f"{workdir}/ids", keep_ids=True).collect(), key=lambda r: r["start"])
    assert len(rows) == docs.count() and [r["start"] for r in rows] == np.cumsum([0] + [r["n_tokens"] for r in rows])[:-1].tolist()
    ids = [-1 if r["doc_id"] is None else r["doc_id"] for r in rows]
    plain, texts = Tokenizer.from_str(tokenizer), {r[0]: r[1] or "" for r in documents()}
    assert ids == sorted(ids)
    assert all(r["ids"] == plain.encode(texts[r["doc_id"]], add_special_tokens=False).ids + [1] for r in rows)


def test_mix_meets_targets(docs):
    assert mixing.capped_targets([100, 10, 10], [1, 2, 3]) == [60, 30, 30]
    rows = docs.select("source", mixing.n_words(F.col("text")).alias("size"))
    targets = {r["source"]: r["target"] for r in mixing.source_targets(rows).collect()}
    mixed = mixing.mix_documents(docs, 64)
    assert mixed.columns == docs.columns
    found = {r["source"]: r["n"] for r in mixed.groupBy("source").agg(F.sum(mixing.n_words(F.col("text"))).alias("n")).collect()}
    assert all(abs(found[name] - target) <= 130 for name, target in targets.items())
    sizes = Counter()
    for r in mixed.collect():
        sizes[r["doc_id"]] += len(words(r["text"]))
    assert all(sizes[i] <= 3 * len(words(text)) for i, text in {r[0]: r[1] for r in documents()[1:-2]}.items())
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_draws_follow_one_law_at_every_size():
    rng = np.random.default_rng(5)
    for colours, taken in (([600, 399], 300), ([6 * 10**8, 3 * 10**8], 10**8), ([3 * 10**9, 10**9], 10**9), ([10**12, 4 * 10**12], 3 * 10**12), ([10**9, 50], 5 * 10**8)):
        total, share = sum(colours), colours[0] / sum(colours)
        found = np.array([draws.hypergeometric(rng, np.array(colours), taken) for _ in range(2000)])
        assert (found.sum(axis=1) == taken).all() and (found >= 0).all() and (found <= colours).all()
        variance = taken * share * (1 - share) * (total - taken) / (total - 1)
        assert abs(found[:, 0].mean() - taken * share) < 5 * (variance / 2000) ** 0.5 and 0.8 < found[:, 0].var() / variance < 1.25


def test_shuffle_sends_every_row_anywhere_alike(spark):
    # 40 rows in 3 partitions, shuffled 40 times: how often each row comes to each of 4 shards and first half slots.
    rows, seen = spark.range(40).repartition(3).checkpoint(), np.zeros((40, 8))
    for seed in range(40):
        for r in sharding.shuffle_into_shards(rows, 4, seed).toArrow().to_pylist():
            seen[r["id"], 2 * r["shard"] + (r["slot"] >= 5)] += 1
    chi = ((seen - 40 / 8) ** 2 / (40 / 8)).sum()
    assert abs(chi - 7 * 40) < 5 * (2 * 7 * 40) ** 0.5


def test_mixed_blocks_are_joined_without_a_broadcast(docs):
    rows = mixing.numbered(docs)
    blocks = mixing.mix_blocks(rows, mixing.source_targets(rows), 64)
    assert blocks.count() > 100
    plan = blocks._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [source_id" in plan.replace("#", " ").replace("SortMergeJoin(skew=true)", "SortMergeJoin")


def test_pairs_grow_in_proportion_to_a_group(spark, monkeypatch):
    monkeypatch.setattr(near_dups, "BLOCK_ROWS", 32)
    sizes, search = [], near_dups.candidate_pairs

    def counted(members, every):
        pairs = search(members, every)
        sizes.append(pairs.count())
        return pairs

    monkeypatch.setattr(near_dups, "candidate_pairs", counted)
    found = []
    for copies in (150, 300):
        # Made-up near copies that differ in their last word.
        rows = spark.createDataFrame([(i, f"{prose(1, 120)} end{i}") for i in range(copies)], "doc_id long, text string")
        assert {r["component_id"] for r in near_dups.near_duplicates(rows).collect()} == {0}
        found.append(sum(sizes))
        sizes.clear()
    assert found[1] < 2.6 * found[0]


def test_marks_find_all_similar_sets_of_any_size():
    rng = np.random.default_rng(9)
    base = rng.integers(0, 2**63, 2000, dtype=np.uint64)
    ends = [1, 2, 3, 4, 150, 191, 192, 193, 200, 250, 256, 257, 300, 340, 342, 400, 1600, 2000]
    sets = [np.sort(base[:size]) for size in ends]
    marked = near_dups.MarkedSets([near_dups.marks(shingles) for shingles in sets])
    for a, size in enumerate(ends):
        found = marked.similarity(a, np.arange(len(ends))) > 0
        want = np.minimum(ends, size) >= 0.75 * np.maximum(ends, size)
        assert (found == want).all()


def test_near_duplicates_match_brute_force_over_many_blocks(spark, docs, monkeypatch):
    monkeypatch.setattr(near_dups, "BLOCK_ROWS", 3)
    test_near_duplicates_match_brute_force(docs)


def test_near_duplicates_match_brute_force(docs):
    sets = {r[0]: set(shingle_set(r[1]).tolist()) for r in documents() if r[0] is not None}
    want = {i: min([i] + [j for j in sets if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]) for i in sets}
    got = [r for r in near_dups.near_duplicates(docs).collect() if r["doc_id"] is not None]
    assert {r["doc_id"]: r["component_id"] for r in got} == want and len(got) == docs.count() - 1
    kept = near_dups.keep_one_of_each(docs)
    assert kept.columns == docs.columns and Counter(r["doc_id"] for r in kept.collect()) == Counter([*set(want.values()), None])
    assert near_dups.near_duplicates(docs.limit(0)).count() == 0


def test_links_that_the_first_search_misses_are_confirmed(docs, monkeypatch):
    search = near_dups.candidate_pairs
    monkeypatch.setattr(near_dups, "candidate_pairs", lambda members, every: search(members, every).where(F.lit(every)))
    got = {r["doc_id"]: r["component_id"] for r in near_dups.near_duplicates(docs).collect()}
    assert got[0] == got[1] == got[2] == 0 and got[10] == 10


def test_components_of_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 51), (51, 50), (60, 60)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 50: 50, 51: 50}


def test_vector_operators_match_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 16))
    vectors = centres[rng.integers(0, 30, 300)] + rng.normal(0, 0.08, (300, 16))
    vectors[:20] = vectors[0]
    rows = [(i, v.tolist(), int(i % 2)) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1), (904, vectors[0].tolist(), None)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vector_dups.link_near_vectors(df).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = (unit @ unit.T >= 0.98) & (np.arange(300)[:, None] % 2 == np.arange(300) % 2)
    assert all(got[i][0] == near[i].sum() - 1 for i in range(300)) and all(got[r[0]] == (0, r[0]) for r in odd)

    whole = np.floor(vectors * 256).astype(np.int64)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(whole)], "vec_id long, values array<long>")
    found = topk_index.search(table, table.where("vec_id % 50 = 0")).collect()
    for query in range(0, 300, 50):
        scores = whole @ whole[query]
        best = [int(i) for i in np.lexsort((np.arange(300), -scores)) if i != query][:5]
        assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == query] == best


def katz(texts, order):
    """Plain Katz model of lists of words: a function of (history, word), and
    the counts of single words."""
    counts = [Counter() for _ in range(order + 1)]
    for text in texts:
        padded = [b""] * (order - 1) + text
        for i in range(order - 1, len(padded)):
            for n in range(1, order + 1):
                counts[n][tuple(padded[i - n + 1 : i + 1])] += 1
    followers = {}
    for n in range(2, order + 1):
        for gram in counts[n]:
            followers.setdefault(gram[:-1], []).append(gram[-1])
    factors = [[1.0, *ngram_lm.discounts(Counter(table.values()))] for table in counts]
    total = sum(counts[1].values())
    unknown = min(max(sum(n == 1 for n in counts[1].values()) / total, 1 / (total + 1)), 0.5)

    @functools.cache
    def share(history):
        seen = {w: counts[len(history) + 1][*history, w] for w in followers.get(history, [])}
        size = sum(seen.values()) + 1
        kept = {w: n * (factors[len(history) + 1][n] if n <= 5 else 1) / size for w, n in seen.items()}
        return kept, (1 - sum(kept.values())) / (1 - sum(p(history[1:], w) for w in seen))

    def p(history, word):
        if not history:
            return counts[1][word,] / total * (1 - unknown) if counts[1][word,] else unknown
        kept, weight = share(history)
        return kept[word] if word in kept else weight * p(history[1:], word)

    return p, counts[1]


@pytest.mark.parametrize("order", [2, 3])
def test_language_model_matches_plain_one(spark, order):
    # Made-up texts of few words, so that n-grams of all lengths repeat.
    rng = np.random.default_rng(6)
    texts = [" ".join(f"w{int(i)}" for i in rng.zipf(1.6, 40) if i < 500) for _ in range(80)]
    rows = spark.createDataFrame([(i, text, i % 4 > 0) for i, text in enumerate(texts)], "doc_id long, text string, learn boolean")
    p, known = katz([[*words(text), b""] for i, text in enumerate(texts) if i % 4], order)
    for history in [(b"w1",) * (order - 1), (b"w2",) * (order - 1), (b"none",) * (order - 1)]:
        assert abs(sum(p(history, word) for word, in [*known, (b"unknown",)]) - 1) < 1e-9
    got = {r["doc_id"]: r["score"] for r in ngram_lm.score_documents(rows.repartition(5), order).collect()}
    for i, text in enumerate(texts):
        padded = [b""] * (order - 1) + [*words(text), b""]
        want = sum(np.log10(p(tuple(padded[j - order + 1 : j]), padded[j])) for j in range(order - 1, len(padded)))
        assert abs(got[i] - want) < 1e-6


def test_language_model_splits_frequent_histories(spark, monkeypatch):
    # Made-up texts, in many chunks and buckets, with histories of any frequency.
    monkeypatch.setattr(ngram_lm, "_BUCKET_TOKENS", 400)
    rng = np.random.default_rng(7)
    texts = [" ".join(f"w{int(i)}" for i in rng.zipf(1.5, 40) if i < 500) for _ in range(60)]
    rows = spark.createDataFrame([(i, text, i % 4 > 0) for i, text in enumerate(texts)], "doc_id long, text string, learn boolean").repartition(5)
    whole, split = ({r["doc_id"]: r["score"] for r in ngram_lm.score_documents(rows, frequent=most).collect()} for most in (10**6, 3))
    assert len(whole) == 60 and all(abs(split[i] - score) < 1e-9 for i, score in whole.items())


def test_language_model_keeps_few_bytes_a_word(spark):
    # Made-up texts of frequent and rare words.
    rng = np.random.default_rng(8)
    texts = [" ".join(f"w{int(i)}" for i in rng.zipf(1.3, 1000)) for _ in range(300)]
    rows = spark.createDataFrame([(i, text, i % 10 > 0) for i, text in enumerate(texts)], "doc_id long, text string, learn boolean").coalesce(1)
    folder = Path(spark.sparkContext._jsc.sc().getCheckpointDir().get().removeprefix("file:"))
    before = set(folder.rglob("part-*"))
    scored = ngram_lm.score_documents(rows)
    assert sum(file.stat().st_size for file in set(folder.rglob("part-*")) - before) < 15 * 300_000
    assert scored.count() == 300


def test_language_model_is_exact_on_counts(docs):
    learn = F.coalesce(F.col("doc_id") % 4 != 0, F.lit(True))
    got = ngram_lm.score_documents(docs.withColumn("learn", learn)).collect()
    rows = documents()
    known = Counter(w for r in rows if r[0] is None or r[0] % 4 for w in [*words(r[1]), b""])
    total, texts = sum(known.values()), {r[0]: [*words(r[1]), b""] for r in rows}
    assert len(got) == len(rows)
    for r in got:
        base = sum(np.log10((known[w] + 0.1) / (total + 0.1 * (len(known) + 1))) for w in texts[r["doc_id"]])
        assert r["train_tokens"] == total and r["n_known"] == sum(known[w] > 0 for w in texts[r["doc_id"]])
        assert abs(r["base_score"] - base) < 1e-6 and r["score"] < 0


def test_quality_separates_held_out_documents(spark):
    good = [(i, prose(i, 100), 1) for i in range(0, 300, 2)]
    poor = [(i, " ".join(w + "###" for w in prose(i, 80).split()), 0) for i in range(1, 300, 2)]
    rows = spark.createDataFrame(good + poor + [(900, None, None), (901, "", 1)], "doc_id long, text string, quality int")
    model = quality.fit_quality(rows.where("doc_id < 200").select("doc_id", "text"), rows.select("doc_id", "quality"))
    scores = {r["doc_id"]: r["s"] for r in rows.select("doc_id", model.column(F.col("text")).alias("s")).collect()}
    right = sum((scores[i] >= 0.3) == (i % 2 == 0) for i in range(200, 300))
    assert right >= 95 and all(0 <= s <= 1 for s in scores.values()) and len(scores) == 302
    empty = quality.fit_quality(rows.select("doc_id", "text"), rows.select("doc_id", "quality").limit(0))
    assert rows.select(empty.column(F.col("text")).alias("s")).distinct().collect() == [(1.0,)]


def test_long_runs_hash_like_short_ones():
    hashes = np.random.default_rng(6).integers(0, 2**63, 90).astype(np.uint64)
    total = np.zeros(41, np.uint64)
    for i in range(50):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + 41]
    assert (runs(hashes, 50) == spread(total)).all() and not len(runs(hashes[:49], 50))


def test_mix_does_not_depend_on_partitions(docs):
    counts = [Counter(map(str, mixing.mix_documents(rows, 64).collect())) for rows in (docs, docs.repartition(7))]
    assert counts[0] == counts[1]


def test_tokenizer_folder_is_a_parameter():
    folder = os.environ["TOKENIZER_DIR"]
    assert tokenizer_content(folder, "byte_bpe_50k.json") == tokenizer_content(None, "byte_bpe_50k.json")
