"""The text operators on small tables made up for these tests, against brute force."""

import glob
import hashlib
import os
import random
import time
import zlib

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from obsmart.llm import (
    bpe,
    exact_dedup,
    fingerprints,
    language,
    mixing,
    near_dedup,
    quality,
    sharding,
    text_features,
    training_order,
    warc,
)
from obsmart.session import shared_dir

WORDS = [a + b + c for a in "bdfgk" for b in "aeiou" for c in ("n", "r", "st", "")]
MAGIC = "WARC/1.1\r\n"


def prose(rng, count):
    return " ".join(rng.choice(WORDS) for _ in range(count))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: nulls, blanks, short and long ones, exact and near copies, and a shared passage."""
    rng = random.Random(5)
    base, passage = prose(rng, 120).split(), prose(rng, 60)
    rows = [None, "", " \t\n", "one", "One  ONE", "one", "é ü", "<|endoftext|>", "a b", "0 1 2", prose(rng, 9000)]
    for _ in range(25):
        copy = list(base)
        for place in rng.sample(range(len(copy)), rng.randrange(4)):
            copy[place] = rng.choice(WORDS)
        rows.append(" ".join(copy))
    rows += [f"{prose(rng, rng.randrange(5, 80))} {passage}" for _ in range(25)]
    rows += [prose(rng, rng.randrange(1, 200)) for _ in range(40)] + [" ".join(base)] * 5
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names the operators use themselves."""
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}", i, "x") for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, shard int, digest string"
    return spark.createDataFrame(rows, schema).repartition(5)


def shingles(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\x0b\x0c\r":
        lower = lower.replace(blank, " ")
    words = [w for w in lower.split(" ") if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_exact_duplicates_match_sql(spark, docs):
    found = sorted(map(tuple, exact_dedup.label_duplicates(docs).collect()))
    database = duckdb.connect()
    database.register("documents", docs.select("doc_id", "text").toArrow())
    expected = database.sql(exact_dedup.EXACT_DUPLICATES_SQL).fetchall()
    assert found == sorted(map(tuple, expected))
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.count() == len({row[4] for row in found})
    assert kept.columns == docs.columns


def test_repeated_ids_lose_only_copies(spark):
    rows = [(1, "a"), (2, "a"), (2, "b"), (3, "c"), (3, "c"), (None, "d"), (None, "d"), (None, "a"), (4, None), (5, "")]
    kept = exact_dedup.drop_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == [(1, "a"), (2, "b"), (3, "c"), (4, None), (None, "d")]


def test_near_duplicates_match_brute_force(docs, texts):
    sets = [shingles(t) for t in texts]
    root = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    found = sorted(map(tuple, near_dedup.label_near_duplicates(docs).collect()))
    assert found == [(i, len(s), root[i]) for i, s in enumerate(sets)]


def test_links_between_components_in_small_parts(spark, monkeypatch):
    """Made-up texts, many of them just on either side of the similarity, asked part by part."""
    monkeypatch.setattr(near_dedup, "LEADER_ROUNDS", 1)
    monkeypatch.setattr(near_dedup, "PART_SHINGLES", 200)
    draw = random.Random(5)
    base = [f"w{k}" for k in range(60)]
    texts = []
    for _ in range(90):
        words = list(base)
        for _ in range(draw.randint(0, 2)):
            words[draw.randrange(60)] = f"x{draw.randrange(40)}"
        texts.append(" ".join(words[: draw.randint(50, 60)]))
    sets = [shingles(text) for text in texts]
    root = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if root[i] != root[j] and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    found = near_dedup.label_near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert sorted(map(tuple, found.collect())) == [(i, len(s), root[i]) for i, s in enumerate(sets)]


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 99), (99, 98), (60, 60)]
    found = near_dedup.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == [(i, 0) for i in range(41)] + [(98, 98), (99, 98), (100, 98)]


def test_encoding_equals_the_tokenizers_library(docs, texts):
    path = bpe.default_vocabulary()
    reference = Tokenizer.from_file(path)
    for row in bpe.round_trip(docs, path).collect():
        expected = reference.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.token_ids == expected
        assert row.decoded_text == reference.decode(expected, skip_special_tokens=False)


def test_a_task_encodes_and_decodes_in_one_worker(spark, docs):
    for frame in (bpe.round_trip(docs, bpe.default_vocabulary()), corpus_pipeline.encode(spark, docs, "")):
        plan = frame._jdf.queryExecution().executedPlan().toString()
        assert plan.count("ArrowEvalPython") == 1


def test_shards_are_exact_and_gapless(docs, texts):
    rows = sharding.shuffle_into_shards(docs, shards=7, seed=3).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(7)}
    sizes = [len(x) for x in slots.values()]
    assert max(sizes) - min(sizes) <= 1
    assert all(x == list(range(len(x))) for x in slots.values())
    assert sharding.shuffle_into_shards(docs.limit(0)).count() == 0


def test_shards_hold_whole_documents(spark, docs, texts, tmp_path):
    docs.drop("shard").write.parquet(f"{tmp_path}/documents.parquet")
    stored = f"{shared_dir(spark)}/obsmart/document-shards-*"
    before = set(glob.glob(stored))
    rows = sharding.document_shards(spark, str(tmp_path)).collect()
    [path] = set(glob.glob(stored)) - before
    moved = {r.doc_id: r for r in spark.read.parquet(path).collect()}
    assert {i: r.text for i, r in moved.items()} == dict(enumerate(texts))
    assert {"lang", "source", "digest"} <= set(moved[0].asDict())
    for row in rows:
        data = (texts[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32) == (len(data) + 1, zlib.crc32(data))
        assert (row.shard, row.slot) == (moved[row.doc_id].shard, moved[row.doc_id].slot)
    assert len(rows) == len(texts)


def test_both_permutations_of_a_shuffle_are_unrelated(spark):
    rows = sharding.shuffle_into_shards(spark.range(4000).repartition(4), shards=4).orderBy("shard", "slot").collect()
    order = np.array([r.id for r in rows])
    assert abs(np.corrcoef(order[:-1], order[1:])[0, 1]) < 0.06
    assert abs(np.corrcoef(order, np.arange(len(order)))[0, 1]) < 0.06


def test_hypergeometric_mean_and_spread():
    rng = random.Random(1)
    draws = np.array([sharding.hypergeometric(rng, 300, 1000, 100) for _ in range(4000)])
    assert abs(draws.mean() - 30) < 0.4
    assert abs(draws.var() - 100 * 0.3 * 0.7 * 900 / 999) < 1.5
    assert sharding.hypergeometric(rng, 5, 5, 3) == 3
    assert sharding.hypergeometric(rng, 0, 5, 3) == 0


def test_fingerprints_estimate_similarity(docs, texts):
    one = fingerprints.with_fingerprint(docs.select("doc_id", "text"), "text", "mark")
    base = one.where("doc_id = 11").select(F.col("mark").alias("other"))
    rows = one.crossJoin(base).select("doc_id", fingerprints.likeness(F.col("mark"), F.col("other")).alias("near")).collect()
    for row in rows:
        a, b = shingles(texts[row.doc_id]), shingles(texts[11])
        assert abs(row.near - len(a & b) / len(a | b)) < 0.15
    by_text = {}
    for row in one.collect():
        assert by_text.setdefault(texts[row.doc_id], row.mark) == row.mark


def test_codewords_are_apart():
    for languages in (2, 4, 9):
        code = language.codewords(languages)
        apart = (code.shape[1] - code @ code.T) / 2 + np.eye(languages) * 99
        assert apart.min() >= max(1, code.shape[1] // 4)


def test_language_of_odd_texts(spark, docs):
    rows = [("der hund und die katze " * 3, "de"), ("the dog and the cat " * 3, "en")] * 5
    model = language.fit(spark.createDataFrame([*rows, (None, "en"), ("x", None)], "text string, lang string"))
    odd = [(None,), (" 12 !?",), ("the cat",), ("die katze und",)]
    table = spark.createDataFrame(odd, "text string")
    found = [r[0] for r in table.select(language.predict(spark, model, F.col("text"))["language"]).collect()]
    assert found == ["und", "und", "en", "de"]
    assert language.fit(docs.limit(0)) is None
    assert table.select(language.predict(spark, None, F.col("text"))["language"]).distinct().count() == 1


def test_held_out_accuracy_of_the_classifiers(spark):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, tables_dir).where("held_out").join(truth, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    scored = quality.document_quality(spark, tables_dir).where("held_out").join(labels, "doc_id")
    assert scored.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.9


def test_word_hashes_depend_on_the_word_alone():
    def hashes(text):
        return text_features.word_hashes(np.frombuffer(text.encode(), np.uint8)).tolist()

    assert hashes("ab  cd\tab\n")[0] == hashes("x ab")[1] == hashes("ab  cd\tab\n")[2]
    assert len(set(hashes("ab ba abb a b aab"))) == 6
    assert hashes(" ") == []


def test_mixing_reaches_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice("aab"), rng.choice(["en", "de", None]), "t", rng.randrange(50)) for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, source string, lang string, topic string, tokens long")
    mixed = mixing.sample_to_targets(table, targets={"source": {"a": 0.3, "b": 0.7}})
    expected = F.sum(F.col("probability") * F.col("tokens"))
    by_source = {r[0]: r[1] for r in mixed.groupBy("source").agg(expected).collect()}
    assert by_source["b"] / sum(by_source.values()) == pytest.approx(0.7, abs=0.002)
    assert mixed.where("probability > 1.000001").count() == 0
    assert mixing.sample_to_targets(table.limit(0)).count() == 0


def test_a_small_cell_does_not_shrink_the_sample(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice("aaaaab"), rng.choice(["en", "de", None]), "t", 100) for i in range(3000)]
    rows += [(5000 + i, f"small{i}", "en", "t", 100) for i in range(20)]
    table = spark.createDataFrame(rows, "doc_id long, source string, lang string, topic string, tokens long")
    mixed = mixing.sample_to_targets(table, targets=mixing.TARGETS, budget=0.8)
    expected = F.sum(F.col("probability") * F.col("tokens")) / F.sum("tokens")
    assert mixed.agg(expected).first()[0] == pytest.approx(0.8, abs=0.002)
    kept = {r[0]: r[1] for r in mixed.groupBy("source").agg(expected).collect()}
    assert min(kept[s] for s in kept if s != "a") > 0.99
    assert mixing.sample_to_targets(table.limit(0), targets=mixing.TARGETS, budget=0.8).count() == 0


def test_archives_reject_magic_inside_payloads(spark, tmp_path):
    inner = f"{MAGIC}WARC-Type: response\r\nWARC-Record-ID: <urn:page:77>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    pages = [None, "", MAGIC, "x" * 200 + inner + "y", inner * 3, "x" * 200 + inner + "y", "é" * 120, "é" * 120, "ab", "ab"]
    rows = [(i, None if i % 2 else "http://a b", html) for i, html in enumerate(pages)]
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2), path)
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    first, expected = {}, []
    for i, html in enumerate(pages):
        data = (html or "").encode()
        digest = hashlib.sha256(data).hexdigest()
        at = first.setdefault(digest, i) if len(data) >= 100 else i
        expected.append((i, len(data), digest, "response" if at == i else "revisit", None if at == i else at))
    assert sorted(map(tuple, warc.read_archives(spark, path).select(columns).collect())) == expected


def test_archived_pages_match_sql(spark, tmp_path):
    page = "<p>made up for the test é</p>" * 9
    rows = [(7, "u", page), (3, None, page), (9, "u", "short"), (4, "", "short"), (5, "x y", None), (6, "u", page + "!")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    database = duckdb.connect()
    database.register("pages", pages.toArrow())
    expected = sorted(database.sql(warc.ARCHIVED_PAGES_SQL).fetchall())
    assert sorted(map(tuple, warc.archived_pages(spark, str(tmp_path)).collect())) == expected


def test_training_order_is_a_permutation_and_resumes(spark, docs, tmp_path):
    for count in (1, 2, 3, 5, 1000, 4097):
        assert sorted(training_order.permuted(np.arange(count), count, 7)) == list(range(count))
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ordered = training_order.in_training_order(training_order.pack_sequences(docs, ranks), key=1)
    path = str(tmp_path / "shards")
    training_order.write_shards(ordered, path)
    expected = sorted((r.slot, bytes(r.tokens)) for r in ordered.collect())
    assert [slot for slot, _ in expected] == list(range(len(expected)))
    assert sorted((r.slot, bytes(r.tokens)) for r in training_order.read_shards(spark, path).collect()) == expected
    later = training_order.read_shards(spark, path, from_slot=5).collect()
    assert sorted((r.slot, bytes(r.tokens)) for r in later) == expected[5:]


def shuffle_files(spark):
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = blocks.getAllFiles()
    names = (files.apply(i).getName() for i in range(files.size()))
    return {name for name in names if name.startswith("shuffle_")}


def test_shards_written_in_parts_leave_no_shuffle_files(spark, docs, tmp_path, monkeypatch):
    monkeypatch.setattr(training_order, "PER_SHARD", 2)
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ordered = training_order.in_training_order(training_order.pack_sequences(docs, ranks), key=1)
    expected = sorted((r.slot, bytes(r.tokens)) for r in ordered.collect())
    path, before = tmp_path / "shards", shuffle_files(spark)
    training_order.write_shards(ordered, str(path))
    shards = (len(expected) + 1) // 2
    assert shards > 2 and [len(list(path.glob(f"shard={s}/*.txt"))) for s in range(shards)] == [1] * shards
    assert sorted((r.slot, bytes(r.tokens)) for r in training_order.read_shards(spark, str(path)).collect()) == expected
    for _ in range(50):  # they are removed in the background
        if shuffle_files(spark) <= before:
            break
        time.sleep(0.2)
    assert shuffle_files(spark) <= before


def test_training_order_of_no_documents(spark, docs, tmp_path):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ordered = training_order.in_training_order(training_order.pack_sequences(docs.limit(0), ranks), key=1)
    training_order.write_shards(ordered, str(tmp_path / "none"))
    assert training_order.read_shards(spark, str(tmp_path / "none")).count() == 0


def test_sequences_hold_the_encoded_texts(docs, texts):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    reference = Tokenizer.from_file(bpe.default_vocabulary())
    reference.encode_special_tokens = True
    packed = training_order.pack_sequences(docs.select("text").coalesce(1).orderBy("text"), ranks).collect()
    ids = np.concatenate([np.frombuffer(r.tokens, "<u2")[: r.n_tokens] for r in packed]).tolist()
    ordered = sorted(texts, key=lambda t: (t is not None, (t or "").encode()))
    assert ids == [i for t in ordered for i in [*reference.encode(t or "", add_special_tokens=False).ids, 50256]]


def test_pipeline_stages_keep_the_columns(spark, docs):
    docs = docs.withColumn("lang", F.lit("en")).drop("shard", "digest")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, "")
        assert kept.columns == docs.columns
    encoded = corpus_pipeline.encode(spark, kept, "")
    assert encoded.where("NOT restored").count() == 0
