"""Corpus preparation against brute force, round trips and held-out accuracy, on small rows
that the tests build. All texts are made up."""

import math
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablekit.llm.context_mixing import fit_mixer, score_texts
from tablekit.llm.decontamination import contaminated_documents
from tablekit.llm.edited_token_counts import REDACTIONS, redactions, token_trees, updated_counts
from tablekit.llm.languages import identify_languages, train_languages
from tablekit.llm.line_quality import LineModel, keep_good_documents, score_documents, train_line_model
from tablekit.llm.near_duplicates import near_duplicate_groups
from tablekit.llm.packing import pack_documents, solve_patterns
from tablekit.llm.repeated_passages import repeated_passages, without_repeated_passages
from tablekit.llm.text_arrays import Texts
from tablekit.llm.token_ids import tokenizer_path
from tablekit.llm.training_order import read_training_order, sequences_of, slots_of, write_training_order
from tablekit.llm.vector_search import nearest_vectors
from tablekit.workspace import scratch_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t ", "one", "One", "́ naïve <|endoftext|> don't!", "no no no no " * 40]


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def prose(seed, count):
    pick = random.Random(seed)
    return [f"{pick.choice('bdfgklmnprst')}{pick.choice('aeiou')}{pick.choice(['n', 'r', 's', 'th', ''])}{pick.randrange(40)}" for _ in range(count)]


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 120)
    out = list(ODD)
    for n in range(40):  # near copies of one text, each with a few words changed
        copy, pick = list(base), random.Random(n)
        for _ in range(n % 9):
            copy[pick.randrange(len(copy))] = f"new{n}x{pick.randrange(99)}"
        out.append(" ".join(copy))
    out += [" ".join(prose(100 + n, 60)) for n in range(40)]
    return out + out[10:14]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(n, text, "xx", n) for n, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score long").repartition(3)


def test_near_duplicates_match_brute_force(docs, texts):
    sets = []
    for text in texts:
        w = words(text)
        sets.append({tuple(w[i : i + 2]) for i in range(len(w) - 1)} or ({tuple(w)} if w else set()))
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    found = sorted(near_duplicate_groups(docs).collect())
    assert [tuple(r) for r in found] == [(n, len(s), g, n == g) for n, (s, g) in enumerate(zip(sets, group))]


def test_packing_holds_every_token_once(docs, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    rows = pack_documents(docs, capacity=64).orderBy("doc_id", "start").collect()
    for n, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        own = [r for r in rows if r.doc_id == n]
        assert [r.start for r in own] == list(range(0, len(ids), 64)) and {r.doc_tokens for r in own} == {len(ids)}
        for r in own:
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes())
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 64


def test_patterns_cover_demand_with_few_sequences():
    # Pieces of up to 12 of 32 units, which nearly fill their sequences.
    demand = np.pad(np.random.default_rng(3).integers(0, 400, 12), (0, 20))
    patterns = solve_patterns(demand)
    assert (sum(p * n for p, n in patterns) == demand).all()
    assert all((p * np.arange(1, 33)).sum() <= 32 for p, _ in patterns)
    assert sum(n for _, n in patterns) <= 1.01 * (demand * np.arange(1, 33)).sum() / 32 + 2


def test_reordered_benchmark_passages_are_found(spark, docs):
    item = prose(7, 40)
    shuffled = " ".join(prose(8, 30) + item[20:] + prose(9, 10) + item[:20]).upper()
    more = spark.createDataFrame([(900, shuffled), (901, " ".join(item[:12]))], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item)), (2, "one"), (3, None)], "item_id long, text string")
    found = contaminated_documents(docs.select("doc_id", "text").union(more), items).collect()
    assert [(r.doc_id, r.item_id, r.matched_words, len(r.tiles)) for r in found] == [(900, 1, 40, 2)]


def test_repeated_passages_are_cut_from_later_documents(spark):
    shared = " ".join(prose(5, 60))
    rows = [(n, " ".join(prose(50 + n, 30)) + "\n" + shared + "\n" + " ".join(prose(80 + n, 30)), n) for n in range(3)]
    rows += [(10 + n, text, n) for n, text in enumerate(ODD)]
    table = spark.createDataFrame(rows, "doc_id long, text string, start long")
    found = {r.doc_id: r for r in repeated_passages(table).collect()}
    assert set(found) == {1, 2} and all(r.kept_doc_ids == [0] and r.n_words > 30 for r in found.values())
    cut = {r.doc_id: r.text for r in without_repeated_passages(table).collect()}
    assert cut.keys() == {r[0] for r in rows}
    for number, text, _ in rows:
        if number in found:
            raw = text.encode()
            assert cut[number].encode() == raw[: found[number].start] + raw[found[number].end :]
        else:
            assert cut[number] == text


def test_repeated_passages_reach_as_far_as_the_copies_agree(spark):
    rows, want = [], {}
    for n in range(60):  # each pair shares one passage, from the shortest that counts on
        shared, size = prose(1000 + n, 20 + n % 40), 20 + n % 40
        for copy in (0, 100):
            rows.append((n + copy, " ".join([f"a{n + copy}", *prose(2000 + n + copy, 30), f"b{n + copy}", *shared, f"c{n + copy}"])))
        before = len(rows[-1][1]) - len(" ".join([*shared, f"c{n + 100}"]))
        want[n + 100] = (before, before + len(" ".join(shared)) + 1, size, [n])
    rows.append((300, " ".join(prose(1039, 19))))  # one word too short
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.start, r.end, r.n_words, r.kept_doc_ids) for r in found} == want and len(found) == len(want)


def test_repeated_words_match_brute_force(spark):
    pick, rows = random.Random(3), []
    sources = [prose(3000 + n, 90) for n in range(4)]
    for n in range(60):  # parts of a few texts, which overlap in ever other ways
        text = []
        for _ in range(3):
            source, begin = pick.choice(sources), pick.randrange(70)
            text += source[begin : begin + pick.randrange(5, 60)] + prose(pick.random(), pick.randrange(3))
        rows.append((n, " ".join(text)))
    want, seen = {}, set()
    for number, text in rows:
        w = text.split()
        runs = {at: tuple(w[at : at + 20]) for at in range(len(w) - 19)}
        want[number] = {at + k for at, run in runs.items() if run in seen for k in range(20)}
        seen |= set(runs.values())
    cut = without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    left = {number: [w for at, w in enumerate(text.split()) if at not in want[number]] for number, text in rows}
    assert {r.doc_id: r.text.split() for r in cut.collect()} == left


def test_passages_are_cut_from_the_text_that_holds_them(spark):
    shared, other = " ".join(prose(5, 60)), "é" * 400
    rows = [(1, shared), (2, "so " + shared), (2, other), (2, None)]
    cut = without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(cut) == 4 and {tuple(r) for r in cut} == {(1, shared), (2, "so "), (2, other), (2, None)}


def test_edited_counts_match_full_encoding(spark):
    secret = "a1b2c3d4e5f6a7b8c9d0e1f2a3b4"  # made up
    rows = [(n, f"{' '.join(prose(n, 70))} mail x{n}@example.com,{secret} {' '.join(prose(n, 40))}") for n in range(9)]
    rows += [(20 + n, text) for n, text in enumerate(ODD)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    tokenizer = Tokenizer.from_file(tokenizer_path())
    count = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    found = {r.doc_id: r for r in updated_counts(table, token_trees(table), redactions(table)).collect()}
    for number, text in rows:
        edited = text or ""
        for put, pattern in REDACTIONS.items():
            edited = re.sub(pattern, put, edited)
        assert (found[number].n_tokens, found[number].n_tokens_after) == (count(text or ""), count(edited))
    assert found[0].n_edits == 2 and 0 < found[0].n_bytes_encoded < len(rows[0][1])


def test_base_scores_match_word_counts(docs, texts):
    tokens = [[*words(t), None] for t in texts]
    counts = Counter(w for n, t in enumerate(tokens) if n % 3 for w in t)
    total, distinct = sum(counts.values()), len(counts)
    for r in score_texts(docs, "doc_id % 3 > 0").collect():
        want = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in tokens[r.doc_id])
        assert math.isclose(r.base_score, want, rel_tol=1e-9)
        assert (r.n_tokens, r.n_known) == (len(tokens[r.doc_id]), sum(w in counts for w in tokens[r.doc_id]))
        assert r.train_tokens == total and r.score < 0


def test_long_texts_teach_the_mixer(spark):
    """Made-up words; q occurs in the long texts only."""
    short = [" ".join(prose(n, 20)) for n in range(60)]
    long = [" ".join(f"q{word}q" for word in prose(100 + n, 5000)) for n in range(4)]
    mixer = fit_mixer(spark.createDataFrame([(t,) for t in short + long], "text string"), 21_264)
    assert mixer.code.length[ord("q")] <= 4 and np.ptp(mixer.weights) > 0.1


def test_word_order_matters_to_likelihood_and_partitions_do_not(spark):
    """Made-up sentences in which each word calls for the next; half of those kept back are shuffled."""
    pick, rows = random.Random(4), []
    after = {f"{a}{b}": [f"{b}{c}" for c in "aeiou"] for a in "aeiou" for b in "aeiou"}
    for n in range(900):
        said = [pick.choice(sorted(after))]
        while len(said) < 40:
            said.append(pick.choice(after[said[-1]]))
        rows.append((n, " ".join(said)))
        if n >= 800:
            rows.append((n + 1000, " ".join(pick.sample(said, len(said)))))
    rows += [(5000, None), (5001, ""), (5002, "x" * 1_200_000), (5003, rows[850][1]), (None, rows[850][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("a clashing name"))
    one, many = (score_texts(docs.repartition(n), "doc_id < 800").collect() for n in (1, 7))
    scores = {r.doc_id: r.score for r in one}
    assert len(one) == len(rows) and all(math.isclose(scores[r.doc_id], r.score, rel_tol=1e-5) for r in many)
    assert sum(scores[n] - scores[n + 1000] for n in range(800, 900)) / 100 > 5
    assert sum(r.score - r.base_score for r in one if r.doc_id in range(800, 900)) / 100 > 5
    assert scores[5000] == scores[5001] < 0 and math.isfinite(scores[5002]) and scores[5003] == scores[None]


def test_slots_are_a_permutation():
    for count in (1, 2, 5, 1000, 4097):
        slots = slots_of(np.arange(count), count, key=9)
        assert sorted(slots) == list(range(count))
        assert (sequences_of(slots, count, key=9) == np.arange(count)).all()


def test_training_order_round_trip(spark, texts):
    table = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    shards = write_training_order(table, scratch_path(spark, "test-order"), length=50, shard_sequences=16)
    rows = read_training_order(spark, shards).collect()
    assert sorted(r.slot for r in rows) == list(range(shards.sequences))
    stream = np.frombuffer(b"".join(r.ids for r in sorted(rows, key=lambda r: r.sequence_id)), "<u2").tolist()
    tokenizer = Tokenizer.from_file(tokenizer_path())
    want = [i for t in texts for i in [*tokenizer.encode(t or "", add_special_tokens=False).ids, 49407]]
    assert stream[: len(want)] == want and set(stream[len(want) :]) <= {49407}
    assert read_training_order(spark, shards, first_slot=20).count() == shards.sequences - 20


def test_nearest_vectors_match_brute_force(spark):
    values = np.random.default_rng(5).normal(0, 0.2, (300, 16)).round(3)
    values[50:60] = values[0]  # ties
    rows = [(n, v.tolist()) for n, v in enumerate(values)]
    rows += [(400, None), (401, [None] * 16), (402, [float("nan")] * 16), (403, [float("inf")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = np.floor(256 * values).astype(int)
    found = nearest_vectors(table, table.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect()
    want = []
    for q in range(0, 300, 20):
        scores = whole @ whole[q]
        best = [n for n in np.lexsort((np.arange(300), -scores)) if n != q][:5]
        want += [(q, k, n, scores[n]) for k, n in enumerate(best, start=1)]
    assert [tuple(r) for r in found] == want


def test_models_on_held_out_documents(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    model = train_line_model(docs, labels)
    scored = score_documents(docs, model).join(labels, "doc_id").where("crc32(cast(cast(doc_id as string) as binary)) % 4 = 2")
    right, every = scored.selectExpr("count_if(predicted = quality)", "count(*)").first()
    assert right > 0.95 * every
    kept = keep_good_documents(docs, model)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    told = identify_languages(docs, train_languages(docs)).join(docs.select("doc_id", "lang"), "doc_id")
    right, every = told.where("crc32(cast(cast(doc_id as string) as binary)) % 4 = 2").selectExpr("count_if(lang_pred = lang)", "count(*)").first()
    assert right > 0.95 * every


def test_quality_without_labels_keeps_all(spark, docs):
    labels = spark.createDataFrame([(-5, 1)], "doc_id long, quality int")
    assert keep_good_documents(docs, train_line_model(docs, labels)).count() == docs.count()


def test_training_order_keeps_large_ids(spark):
    table = spark.createDataFrame([("one two",), (None,)], "text string").coalesce(1)
    shards = write_training_order(table, scratch_path(spark, "test-order"), length=4, end_id=70_000)
    rows = read_training_order(spark, shards).orderBy("sequence_id").collect()
    ids = Tokenizer.from_file(tokenizer_path()).encode("one two", add_special_tokens=False).ids
    assert np.frombuffer(b"".join(r.ids for r in rows), "<u4")[: len(ids) + 2].tolist() == [*ids, 70_000, 70_000]


def test_near_duplicates_of_each_text_of_a_doc_id(spark):
    one, two = prose(21, 60), prose(22, 60)
    rows = [(5, " ".join(one)), (5, " ".join(two)), (7, " ".join([*one, "more"])), (8, " ".join([*two, "more"]))]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(5, 5), (5, 5), (7, 5), (8, 5)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert near_duplicate_groups(docs).count() == 0
    assert pack_documents(docs).count() == 0
    assert repeated_passages(docs).count() == 0
    assert without_repeated_passages(docs).count() == 0
    assert score_documents(docs, train_line_model(docs, labels)).count() == 0
    assert identify_languages(docs, train_languages(docs)).count() == 0
    assert score_texts(docs, "true").count() == 0
    assert updated_counts(docs, token_trees(docs), redactions(docs)).count() == 0
    assert contaminated_documents(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_vectors(vectors, vectors).count() == 0
    shards = write_training_order(docs, scratch_path(spark, "test-order"))
    assert shards.sequences == 0 and read_training_order(spark, shards).count() == 0


@pytest.mark.parametrize(("size", "capacity", "most"), [(9, 2048, 5), (48, 100, 500), (56, 100, 1000)])
def test_short_texts_fill_their_sequences(spark, size, capacity, most):
    table = spark.createDataFrame([(n, "a " * (size - 1)) for n in range(1000)], "doc_id long, text string")
    found = pack_documents(table, capacity=capacity).groupBy("sequence_id").agg({"length": "sum"}).collect()
    assert len(found) <= most and max(r[1] for r in found) <= capacity


def test_repeated_vectors_count_once(spark):
    rows = [(n, [n / 256, 1.0]) for n in range(9)] + [(8, [8 / 256, 1.0])] * 3 + [(7, [7 / 256, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors(table, table.where("vec_id = 8"), k=4).orderBy("rank").collect()
    assert [(r.query_id, r["rank"], r.vec_id) for r in found] == [(8, n, 8 - n) for n in range(1, 5)]


def test_many_short_lines_need_little_memory():
    lines = 400_000
    text = b"a\n" * lines
    model = LineModel(np.ones((149, 3), np.float32), 1.0)
    tracemalloc.start()
    scores = model.document_scores(Texts(np.frombuffer(text, np.uint8), np.array([0, len(text)])))
    assert len(scores) == 1 and tracemalloc.get_traced_memory()[1] < 400 * lines
    tracemalloc.stop()
