"""Text operators against brute force, round trips and held-out accuracy. All texts, URLs and turns are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shelfcast.llm import (
    components, cotraining, license_scan, mixing, packing, preferences, quality_rules, simhash, toxicity, url_rules, vector_search,
)
from shelfcast.llm.jobs import URL_RULES_SQL, word_tokenizer
from shelfcast.llm.text import spaced_words
from shelfcast.session import shared_dir

DOC = "doc_id long, text string, lang string, source string, fingerprint string, size long, row int"
TOKENIZER = bool(os.environ.get("TOKENIZER_DIR"))


@pytest.fixture(scope="module", autouse=True)
def shared_folder(spark):
    shared_dir(spark)


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(("ba", "ne", "ti", "ro", "su", "mi"), k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with repeats, nulls, ties, a very long one, and columns named like results."""
    texts = [prose(i, 60 + i) for i in range(12)]
    texts += [texts[3], texts[3] + " extra", None, "", " \n\t ", "one", prose(99, 30_000), texts[5].upper(), "é ñ\x0bß"]
    rows = [(i, t, "en" if i % 2 else None, ["b", "a", None][i % 3], "clash", 7, 7) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, texts[4], None, "a", "clash", 7, 7)], DOC)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_url_rules(spark):
    urls = [
        ("http://x.Example.NET/en/a?b", "example.net/en/", "allow"), ("https://example.net/fr/", "net/", "block"), ("http://a.net", None, "allow"),
        ("http://example.com/de/#x", "example.com/de/", "block"), ("http://notexample.com/de/", None, "allow"), ("ftp://q.org/fr/1", "org/fr/", "allow"),
        (None, None, "allow"), ("", None, "allow"), ("example.net/en/", None, "allow"), ("http://example.net/en/?u=http://a.org/fr/", "example.net/en/", "allow"),
        ("http://" + "a." * 3000 + "net/" + "x/" * 3000, "net/", "block"), ("http://", None, "allow"),
    ]
    pages = spark.createDataFrame([(i, u, "clash") for i, (u, _, _) in enumerate([*urls, urls[0]])], "page_id long, url string, rule string")
    rules = spark.sql(URL_RULES_SQL)
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages, rules).collect()}
    assert got == {i: x[1:] for i, x in enumerate([*urls, urls[0]])}
    assert url_rules.judge_urls(pages, rules.where("false")).where("verdict = 'allow'").count() == len(pages.collect())
    assert url_rules.judge_urls(pages.where("false"), rules).count() == 0


def test_license_scan_finds_every_place(spark, empty):
    filler = prose(1, 63)
    texts = [f"{filler} CC-BY 4.0, cc by; All\nrights reserved", "GNU General Public Licence", None, "", "general public license " * 90, "ccby cc xby K"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in license_scan.license_report(docs).collect()}
    assert (got[0]["n_base"], got[0]["first_word"], got[0]["last_word"], got[0]["base_labels"]) == (3, 63, 69, "cc-by,reserved")
    assert (got[4]["n_base"], got[4]["first_word"], got[4]["last_word"], got[4]["n_words"]) == (90, 0, 267, 270)
    assert all(got[i]["n_base"] == 0 and got[i]["first_word"] is None and got[i]["base_labels"] == "" for i in (1, 2, 3, 5))
    assert license_scan.license_report(empty).count() == 0


def test_license_join_equals_all_pairs():
    rng, vocabulary = random.Random(5), [f"w{i}" for i in range(12)]
    templates = [license_scan.Template(str(i), " ".join(rng.choices(vocabulary, k=rng.randint(1, 6))), threshold=rng.choice((0.5, 0.8, 1.0))) for i in range(20)]
    join = license_scan.BlockJoin(templates, Counter({w.encode(): i for i, w in enumerate(vocabulary)}), stride=5)
    words = [w.encode() for w in rng.choices([*vocabulary, "x", "y", "z"], k=400)]
    expected = {
        (start, t.label) for start in range(0, 400, 5) for t in templates
        if len(set(t.words) & set(words[start : start + join.reach])) >= t.needed
    }
    assert {(m[0], m[1]) for m in join.matches(words)} == expected


def test_short_and_long_pieces_meet_however_they_lie(spark, monkeypatch):
    monkeypatch.setattr(packing, "ITEMS", 100)
    # Every long piece lies before every short one, and the two fill a sequence together.
    pieces = spark.range(800).repartitionByRange(8, "id").select(F.col("id").alias("item"), F.when(F.col("id") < 400, 1400).otherwise(648).alias("length"))
    placed = packing.assign_sequences(pieces.checkpoint(), 2048)
    assert placed.select("sequence_id").distinct().count() <= 440 and placed.count() == 800


@pytest.mark.skipif(not TOKENIZER, reason="TOKENIZER_DIR is not set")
def test_long_texts_are_encoded_in_parts(monkeypatch):
    monkeypatch.setattr(packing, "CHARACTERS", 50)
    tokenizer = Tokenizer.from_str(word_tokenizer())
    texts = ["", " ", prose(1, 90), "a" * 300, "x  y \n" * 40, prose(2, 3) + "  ", "é" * 60 + " b", ""]
    assert [ids.tolist() for ids in packing.encoded(tokenizer, texts)] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_a_word_goes_through_the_tokenizer_once():
    seen = []

    class Letters:
        def encode_batch_fast(self, texts, add_special_tokens):
            seen.extend(texts)
            return [SimpleNamespace(ids=[ord(c) for c in text]) for text in texts]

    known = {}
    for texts in (["to be\tor not", "to  be"], ["not\nto be", ""]):
        found = packing.encoded(Letters(), texts, known)
        assert [ids.tolist() for ids in found] == [[ord(c) for c in "".join(text.split())] for text in texts]
    assert sorted(seen) == ["", "be", "not", "or", "to"]


@pytest.mark.skipif(not TOKENIZER, reason="TOKENIZER_DIR is not set")
def test_packing_round_trip(docs, empty):
    definition = word_tokenizer()
    pieces = packing.token_pieces(docs, definition, 512).withColumn("item", F.monotonically_increasing_id()).checkpoint()
    placed = packing.assign_sequences(pieces, 512)
    rows = pieces.join(placed, "item").toPandas().sort_values(["sequence_id", "offset"])
    sizes = rows.groupby("sequence_id")["length"]
    assert (rows["offset"] == sizes.cumsum() - rows["length"]).all() and sizes.sum().max() <= 512
    assert rows["sequence_id"].nunique() <= -(-rows["length"].sum() // 512) + 1
    plain = Tokenizer.from_str(definition)
    for doc in docs.where("doc_id is not null").collect():
        ids = np.array([*plain.encode(doc["text"] or "", add_special_tokens=False).ids, 0], "<u4")
        assert b"".join(rows[rows["id"] == doc["doc_id"]].sort_values("piece")["ids"]) == ids.tobytes()
    whole = {r["sequence_id"]: bytes(r["ids"]) for r in packing.packed_sequences(pieces, placed).collect()}
    assert whole == {k: b"".join(g["ids"]) for k, g in rows.groupby("sequence_id")}
    assert packing.pack_documents(empty, definition).count() == 0


def test_simhash_groups_equal_all_pairs(spark, docs, empty):
    texts = [prose(i % 40, 200) + f" {prose(1000 + i, i % 4)}" for i in range(300)]
    many = docs.select("doc_id", "text").unionByName(spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    got = simhash.near_duplicates(many).toPandas()
    fps = got["fp"].to_numpy("int64").view("uint64")
    group = np.arange(len(fps))
    for i in range(len(fps)):
        for j in np.flatnonzero(np.bitwise_count(fps ^ fps[i]) <= 4):
            group[group == group[j]] = group[i]
    expected = got.groupby(group)["doc_id"].transform("min")
    assert (got["component"] == expected).all()
    assert simhash.near_duplicates(empty).count() == 0


def test_one_document_stays_of_each_group(spark):
    # Made-up texts: copies that share an id, copies without one, and an id that two texts use.
    one, two, three, four = (prose(i, 80) for i in range(4))
    rows = [(1, one), (1, one), (None, one), (None, two), (None, two), (3, three), (2, three), (3, four), (None, four)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.drop_near_duplicates(spark, table, "")
    assert got.columns == table.columns
    assert Counter(map(tuple, got.collect())) == Counter([(1, one), (None, two), (2, three), (3, four)])


def test_large_anchor_is_compared_in_slices(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SLICE_ROWS", 8)
    fps = [(1 << i) | (1 << j) for i in range(12) for j in range(i)] + [0xFFFF << 40]
    distinct = spark.createDataFrame([(x, x) for x in fps], "id long, fp long")
    got = components.connected_components(simhash.close_links(distinct, 4, 3)).toPandas()
    assert set(got["node"]) == set(fps[:-1]) and got["component"].nunique() == 1


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    got = components.connected_components(links.unionByName(links).unionByName(spark.createDataFrame([(900, 901), (None, 5)], "a long, b long"))).toPandas()
    assert dict(zip(got["node"], got["component"], strict=True)) == {**{i: 0 for i in range(200)}, 900: 900, 901: 900}


def test_mix_meets_its_targets(docs, empty):
    size = F.size(spaced_words(F.col("text")))
    spans, rows = mixing.mix(docs, size, block_words=32, shard_slots=16)
    spans, rows = spans.toPandas(), rows.toPandas()
    taken = rows["row"].map(spans.groupby("row")["take"].sum()).fillna(0)
    assert (taken <= 2 * rows["size"]).all()
    assert np.allclose(taken.groupby(rows["source"].fillna("~")).sum(), rows.groupby(rows["source"].fillna("~"))["target"].first(), atol=1)
    assert (spans.groupby("shard")["slot"].nunique() <= 16).all()
    again = mixing.mix(docs, size, block_words=32, shard_slots=16)[0].toPandas()
    key = ["shard", "slot", "row", "skip"]
    assert spans.sort_values(key).reset_index(drop=True).equals(again.sort_values(key).reset_index(drop=True))
    words = mixing.mixed_documents(docs.where("doc_id is not null"), size).select(F.sum(size)).first()[0]
    assert abs(words - 1.5 * rows.loc[rows["id"].notna(), "size"].sum()) <= 3
    assert mixing.mixed_documents(empty, size).count() == 0


def test_mix_of_rows_that_share_an_id(spark):
    # Made-up texts: a third without an id, a third with the same one; every word tells its row.
    texts = [" ".join(f"r{i}w{j}" for j in range(20 + 7 * (i % 9))) for i in range(90)] + [None]
    rows = [((None, 5, i)[i % 3], t, "ab"[i % 2]) for i, t in enumerate(texts)]
    table, size = spark.createDataFrame(rows, "doc_id long, text string, source string"), F.size(spaced_words(F.col("text")))
    got = Counter(w for r in mixing.mixed_documents(table, size, block_words=16).collect() for w in r["text"].split())
    assert max(got.values()) <= 2 and set(got) <= {w for t in texts if t for w in t.split()}
    assert abs(sum(got.values()) - 1.5 * sum(len(t.split()) for t in texts if t)) <= 2
    crowd = spark.range(60).select(F.col("id").alias("row"), F.lit(None).cast("long").alias("id"), F.lit(0).alias("source"), F.lit(3).alias("size"))
    assert sorted(r["start"] for r in mixing._starts(crowd, per_chunk=10).collect()) == list(range(0, 180, 3))


def test_targets_and_permutation():
    assert mixing.target_sizes([100, 10, 100], [3, 1, 2], 315) == pytest.approx([177, 20, 118])
    assert mixing.target_sizes([0, 5], [1, 1], 100) == [0, 10]
    for n in (1, 2, 7, 1000):
        assert sorted(mixing.permuted(np.arange(n), n, key=3)) == list(range(n))


def test_quality_rules_equal_plain_counts(docs, empty):
    junk = [" ".join(prose(1, 9).split() * 4 + ["x"] * 12), "a b\na b\n\n \nc|#&", prose(2, 19), prose(2, 20)]
    extra = docs.sparkSession.createDataFrame([(100 + i, t) for i, t in enumerate(junk)], "doc_id long, text string")
    rows = docs.select("doc_id", "text").unionByName(extra)
    got = quality_rules.quality_report(rows.select(F.struct("*").alias("d"), "text"), id_col="d").collect()
    assert len(got) == rows.count()
    for r in got:
        text = r["d"]["text"] or ""
        words = [w.decode() for w in text.encode().split()]
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        covered = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if x.encode().split()]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))
        assert (r["n_symbols"], r["n_dup_lines"]) == (sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)))
        assert r["base_failed"] == (len(words) < 20 or 100 * len(covered) > 30 * len(words)) and not (r["kept"] and r["base_failed"])
    assert quality_rules.quality_report(empty).count() == 0
    assert quality_rules.keep_good(docs).columns == docs.columns


def test_texts_in_other_scripts_need_no_latin_stop_words(spark):
    # Made-up sentences of ordinary words.
    russian = "Вчера вечером мы долго гуляли по старому парку и говорили о книгах, которые недавно прочитали, а потом зашли в маленькое кафе у реки и выпили горячего чая"
    greek = "Το πρωί πήγαμε στην αγορά για φρέσκα φρούτα και λαχανικά, μετά περπατήσαμε δίπλα στη θάλασσα και το βράδυ μαγειρέψαμε μαζί ένα απλό αλλά νόστιμο φαγητό"
    rows = [(1, russian), (2, greek), (3, " ".join(f"blork{i}x" for i in range(30)))]
    got = quality_rules.quality_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["failed_rules"] for r in got} == {1: [], 2: [], 3: ["stop_word_share"]}


def test_toxicity_on_held_out_and_disguised_texts(spark, docs, empty):
    # Invented insults stand in for abusive words.
    bad = ("grobnik", "zulpert", "morvank")
    rows = [(i, f"{prose(i, 80)} {bad[i % 3] if i % 4 == 0 else ''} {prose(i + 9000, 40)}", int(i % 4 == 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table, table.where("doc_id < 480"), "doc_id", "text", "toxic")
    held = table.where("doc_id >= 480").withColumn("score", toxicity.toxicity_score(model, F.col("text"))).toPandas()
    assert ((held["score"] >= 0.5) == (held["toxic"] == 1)).mean() > 0.97
    disguised = pd.Series([f"{prose(5, 60)} {x}" for x in ("gr0bn1k", "z u l p e r t", "mooorvank", "m*rvank")])
    assert (model.final.probability(model.evidence(disguised)) >= 0.5).all()
    odd = docs.select(toxicity.toxicity_score(model, F.col("text")).alias("s")).toPandas()["s"]
    assert odd.between(0, 0.5).all()
    nothing = toxicity.fit_toxicity(empty, table, "doc_id", "text", "toxic")
    assert docs.select(toxicity.toxicity_score(nothing, F.col("text")).alias("s")).where("s between 0 and 1").count() == docs.count()


def test_spaced_letters_are_parted_into_words(spark):
    # Made-up sentences; every fifth has an insult.
    calm = ("you are a friend of mine", "the air is cold and you said so", "a stone lies in the garden", "all books are in a box", "it is in class")
    rows = [(i, f"{prose(i, 30)} {calm[i % 4]} {'you are an idiot' if i % 5 == 0 else calm[4]} {calm[i % 3]}", int(i % 5 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table, table, "doc_id", "text", "toxic")
    read = toxicity.Restorer(model.letters, model.common).spaced
    assert read("you are a i d i o t") == ["a", "idiot"] and read("y o u i d i o t") == ["you", "idiot"]
    assert read("i-d-1-0-t") == ["idiot"] and read("a a i r") == ["a", "air"] and read("c l a s s") == ["class"]
    texts = pd.Series([f"{prose(7, 30)} {x}" for x in ("you are a i d i o t", "y o u i d i o t", "a c l a s s")])
    assert (model.final.probability(model.evidence(texts)) >= 0.5).tolist() == [True, True, False]


def test_co_training_on_held_out_rows(spark, docs, empty):
    rows = [(i, prose(i, 80) if i % 3 else " ".join(f"{w}##" for w in prose(i, 80).split()), "en", f"s{i % 5}", int(i % 3 > 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, quality int")
    got = cotraining.page_quality(table, table.where("doc_id < 200")).join(table, "doc_id").where("doc_id >= 200").toPandas()
    assert ((got["score"] >= 0.5) == (got["quality"] == 1)).mean() > 0.97
    assert cotraining.page_quality(docs, table.where("false")).where("score between 0 and 1").count() == docs.count()
    assert cotraining.page_quality(empty, table).count() == 0


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "TILE_ROWS", 150)
    rng = np.random.default_rng(3)
    rows = [(i, rng.integers(-90, 90, 16).tolist(), 1) for i in range(400)]
    rows += [(400 + i, rows[7][1], 1) for i in range(9)] + [(500, None, 1), (501, [1, None], 1), (None, rows[0][1], 1), (502, [], 1), (503, [5], 1)]
    rows += [(520, [2_560_000_000, 1], 1), (521, [2_560_000_000, 2], 1), (522, [-(2**40), 2**40], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<long>, score int")
    got = vector_search.top_k(table, F.col("vec_id") % 20 == 0, k=5).collect()
    known = {i: np.array([*v, *[0] * (16 - len(v))]) for i, v, _ in rows if i is not None and v is not None and None not in v}
    expected = {
        (q, n + 1, *x) for q in known if q % 20 == 0
        for n, x in enumerate(sorted(((i, int(v.astype(object) @ known[q])) for i, v in known.items() if i != q), key=lambda x: (-x[1], x[0]))[:5])
    }
    assert set(map(tuple, got)) == expected
    assert vector_search.top_k(table.where("false"), F.lit(True)).count() == 0


def test_preference_pairs(spark):
    chosen = [(1, 0, "user", "hi"), (1, 1, "assistant", "good"), (1, 1, "assistant", "good"), (2, 0, None, None), (3, 0, "user", "alone"), (None, None, "user", "x")]
    rejected = [(1, 0, "user", "hi"), (1, 1, "assistant", "bad"), (1, 2, "user", "why"), (2, 0, None, None), (None, None, "user", "x")]
    a, b = (spark.createDataFrame(x, "conv_id long, turn long, role string, text string") for x in (chosen, rejected))
    rows = sorted(preferences.format_pairs(a, b).collect(), key=lambda r: r["position"])
    assert {r["conv_id"] for r in rows} == {1, 2, None}
    whole = lambda i, part: "".join(r["text"] for r in rows if (r["conv_id"], r["part"]) == (i, part))
    assert whole(1, "prompt") == "<|user|>\nhi<|end|>\n" and whole(1, "chosen") == "<|assistant|>\ngood<|end|>\n"
    assert whole(1, "rejected") == "<|assistant|>\nbad<|end|>\n<|user|>\nwhy<|end|>\n"
    masked = [r["text"][r["mask"]["start"] :][: r["mask"]["length"]] for r in rows if r["part"] == "rejected" and r["mask"]]
    assert masked == ["bad<|end|>"]
    assert whole(2, "chosen") == whole(2, "rejected") == "" and {r["shared_turns"] for r in rows if r["conv_id"] == 2} == {1}
    assert preferences.format_pairs(a, b.where("false")).count() == 0


def test_preference_pairs_of_one_long_conversation(spark):
    # Made-up turns without an id; the second table counts its turns by twos and differs from the 700th on.
    turns = spark.range(1000).select(F.lit(None).cast("long").alias("conv_id"), F.col("id").alias("turn"), F.lit("assistant").alias("role"), F.concat(F.lit("t"), "id").alias("text"))
    other = turns.withColumns({"turn": F.col("turn") * 2, "text": F.when(F.col("turn") < 700, F.col("text")).otherwise("no")})
    got = preferences.format_pairs(turns, other).toPandas()
    assert got["part"].value_counts().to_dict() == {"prompt": 700, "chosen": 300, "rejected": 300} and set(got["shared_turns"]) == {700}
    assert got["text"].str.len().max() < 40
    assert [x.split("\n")[1] for x in got[got["part"] != "rejected"].sort_values("position")["text"]] == [f"t{i}<|end|>" for i in range(1000)]


def test_draws_keep_their_totals_at_any_size():
    for slots in ([5, 0, 1, 90], [3 * 10**12, 10**9, 7, 0], [0, 0], [1]):
        slots = np.array(slots)
        for seed in range(50):
            for take in {0, int(slots.sum()) // 3, int(slots.sum()) // 2, int(slots.sum())}:
                got = mixing._draw(slots, take, np.random.default_rng(seed))
                assert got.sum() == take and (got >= 0).all() and (got <= slots).all()
    large = [mixing._draw(np.array([10**12, 10**12]), 10**12, np.random.default_rng(i))[0] for i in range(300)]
    # Without replacement: 10**12 draws, each even, from twice as many slots.
    assert np.std(large) == pytest.approx(np.sqrt(10**12 * 0.25 * 0.5), rel=0.2)


def test_position_filter_rejects_blocks_without_enough_rare_words(monkeypatch):
    template = license_scan.Template("t", "a b c d e", threshold=0.6)
    join = license_scan.BlockJoin([template], {w.encode(): i for i, w in enumerate("abcde")}, stride=50)
    compared = []
    monkeypatch.setattr(join, "rare", {w: [(t, Words(ws, compared), at) for t, ws, at in x] for w, x in join.rare.items()})
    assert not list(join.matches([b"c", b"d", b"x", b"y", b"z"])) and not compared
    assert [m[3] for m in join.matches([b"c", b"d", b"e", b"x"])] == [0.6] and compared


class Words(frozenset):
    """A template's words that note when they are compared in full."""

    def __new__(cls, words, compared):
        made = super().__new__(cls, words)
        made.compared = compared
        return made

    def __and__(self, other):
        self.compared.append(other)
        return frozenset(self) & other


def test_spaced_words_of_any_length_are_read_as_one():
    # A made-up word of 36 letters, no two neighbours alike.
    word = "bavodirekumasolitenapugihobecyfajowu"
    restorer = toxicity.Restorer(np.zeros((toxicity.CLASSES,) * 3), {word: 1.0}, len(word))
    assert restorer.spaced(" ".join(word)) == [word]


def test_every_unlabelled_row_can_teach(spark):
    # The views' sums over all rows, in tasks, equal those of one plain pass.
    rng = np.random.default_rng(4)
    views = [rng.normal(size=(500, w)).astype("float16") for w in cotraining.WIDTHS.values()]
    rows = spark.createDataFrame([tuple(v[i].tobytes() for v in views) for i in range(500)], "content binary, metadata binary").repartition(7)
    views = [v.astype("float32") for v in views]
    models = [cotraining.fit_logistic(v, v[:, 0] > 0) for v in views]
    hints = cotraining._surest(rows, models, [[], []], (50, 100))
    told = [cotraining._told(v, [h]) for v, h in zip(views, hints, strict=True)]
    assert all(50 <= (t == 0).sum() < 70 and 100 <= (t == 1).sum() < 130 for t in told)
    for i, sums in enumerate(cotraining._told_sums(rows, models, [[h] for h in hints])):
        other = told[1 - i]
        assert np.allclose(sums, cotraining._newton_sums(models[i], views[i][other >= 0], other[other >= 0]))
