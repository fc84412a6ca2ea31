"""Text operators against brute force, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
import zlib

import pytest
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from plaza.llm import bpe_reuse, licenses, line_dedup, packing, quality, sharding, simhash, toxicity
from plaza.llm.tokenizer import default_vocabulary
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, size string, cut string"
PASSAGE = "A passage that several documents share word for word, long enough to be a chunk of its own in any of them."


def table(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in texts], SCHEMA)


def odd_texts():
    rng = random.Random(5)
    words = ["mit", "license", "The", "end", "über", "don't", "  ", "\n", "\t", "1999", "漢字", "😀", "!!", "<|endoftext|>", "é"]
    texts = [(i, " ".join(rng.choices(words, k=rng.randint(0, 60)))) for i in range(40)]
    return [*texts, (40, None), (41, ""), (42, "x" * 30_000), (43, " " * 3000 + "a"), (7, "same id"), (None, "no id"),
            texts[3], texts[3], (50, "word " * 9000)]


@pytest.fixture(scope="module")
def vocabulary():
    return Tokenizer.from_file(default_vocabulary())


def test_encoding_equals_the_tokenizers_library(spark, vocabulary):
    rows = odd_texts() + [(100 + i, f"{i} " + PASSAGE * 3) for i in range(5)]
    got = bpe_reuse.encode_documents(table(spark, rows), chunk_bytes=64).collect()
    expected = []
    for i, text in rows:
        ids = vocabulary.encode(text or "", add_special_tokens=False).ids
        decoded = vocabulary.decode(ids, skip_special_tokens=False)
        expected.append((i, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                         hashlib.sha256(decoded.encode()).hexdigest()))
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("text", [" " * 2_000_000, "\n" * 2_000_000, "a" + " \n" * 700_000 + " b"])
def test_any_length_of_white_space_is_encoded(spark, vocabulary, text):
    ids = vocabulary.encode(text, add_special_tokens=False).ids
    docs = table(spark, [(1, text), (2, "next")])
    got = {r.doc_id: r for r in bpe_reuse.encode_documents(docs).collect()}
    assert (got[1].n_tokens, got[1].ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
    assert packing.pack_documents(docs).where("doc_id = 1").first().doc_tokens == len(ids) + 1


def test_packed_pieces_hold_every_id_once(spark, vocabulary):
    rows = [(i, t) for i, (_, t) in enumerate(odd_texts())]
    got = packing.pack_documents(table(spark, rows), size=64).collect()
    for i, text in rows:
        ids = [*vocabulary.encode(text or "", add_special_tokens=False).ids, 0]
        at = 0
        for p in sorted((p for p in got if p.doc_id == i), key=lambda p: p.start):
            piece = b"".join(x.to_bytes(4, "little") for x in ids[at:at + p.length])
            assert (p.start, p.ids_crc32, p.doc_tokens) == (at, zlib.crc32(piece), len(ids))
            at += p.length
        assert at == len(ids)
    ends: dict[int, int] = {}
    for p in sorted(got, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= 64 and sorted(ends) == list(range(len(ends)))


def test_packing_plan_places_every_length():
    histogram = {1: 7, 3: 1000, 5: 2, 8: 40, 10: 3}
    packs = packing.plan_packs(histogram, size=10)
    placed = {n: sum(p.count * p.lengths.count(n) for p in packs) for n in histogram}
    assert placed == histogram and all(sum(p.lengths) <= 10 for p in packs)


def brute_fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w.decode() for w in lowered.encode().split()]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_components(spark):
    base = " ".join(f"w{i}" for i in range(400))
    rows = odd_texts() + [(200 + i, base.replace(f"w{i} ", "other ")) for i in range(30)] + [(300, base), (301, base)]
    got = simhash.near_duplicates(table(spark, rows)).collect()
    prints = [(i, brute_fingerprint(t)) for i, t in rows]
    root = {p: p for _, p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for a in list(root):
        for b in list(root):
            if (a ^ b).bit_count() <= 2:
                root[find(a)] = find(b)
    lowest: dict[int, int] = {}
    for i, p in prints:
        if i is not None:
            lowest[find(p)] = min(i, lowest.get(find(p), i))
    assert sorted(map(tuple, got), key=str) == sorted(((i, f"{p:016x}", lowest.get(find(p))) for i, p in prints), key=str)
    assert len({r.component_id for r in got if r.doc_id is not None and r.doc_id >= 200}) < 30


def test_every_pair_within_two_bits_shares_a_table():
    masks = simhash.covering_masks()
    assert all(any(not (1 << a | 1 << b) & m for m in masks) for a in range(64) for b in range(64))


def test_repeated_passages_go_but_for_the_first(spark):
    rows = [(1, f"Own start\n{PASSAGE}\nown end"), (2, f"Another start\n{PASSAGE}\nanother end"), (3, PASSAGE),
            (4, "short line\nclean"), (5, "short line\nclean too"), (6, None), (7, ""), (None, PASSAGE + "\nno id")]
    got = line_dedup.remove_repeated_passages(table(spark, rows))
    assert got.columns == ["doc_id", "text", "size", "cut", "removed_lines"]
    texts = {r.doc_id: r.text for r in got.collect()}
    assert len(texts) == len(rows)
    kept = [i for i, t in texts.items() if PASSAGE in (t or "")]
    assert kept == [None]  # null sorts first
    assert texts[1] == "Own start\nown end" and texts[3] == "" and texts[6] is None and texts[7] == ""
    assert texts[4] == "short line\nclean" and texts[5] == "short line\nclean too"


def test_passages_of_short_lines_go_as_a_whole(spark):
    rng = random.Random(3)

    def words(count):
        return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(count))

    passage = "\n".join(words(10) for _ in range(6))
    rows = [(i, f"{words(40)}\n{passage}\n{words(40)}") for i in range(20)]
    texts = {r.doc_id: r.text for r in line_dedup.remove_repeated_passages(table(spark, rows)).collect()}
    assert texts[0] == rows[0][1]
    assert all(texts[i] == t.replace(passage + "\n", "") for i, t in rows[1:])


def test_passages_of_any_line_length_go_to_their_ends(spark):
    rng = random.Random(4)

    def line(size):
        return "".join(rng.choices("abcdefgh ", k=size))

    # Passages of 60 characters and more, made up of lines of every length.
    passages = ["\n".join(line(rng.randint(0, most)) for _ in range(count)) + "\n" + line(60 if most < 9 else 9)
                for most in (3, 12, 40, 90) for count in (4, 5, 9, 30)]
    passages = [p for p in passages if len(p) >= 60]
    rows = [(n * 100 + i, f"{line(20)}\n{p}\n{line(20)}") for n, p in enumerate(passages) for i in range(2)]
    rows.append((9000, "\n".join(["again"] * 40)))
    got = {r.doc_id: r for r in line_dedup.remove_repeated_passages(table(spark, rows)).collect()}
    for n, p in enumerate(passages):
        first, second = rows[2 * n][1], rows[2 * n + 1][1]
        assert got[n * 100].text == first
        assert got[n * 100 + 1].text == second.replace(p + "\n", "")
        assert got[n * 100 + 1].removed_lines == p.count("\n") + 1
    # The first passage of equal lines stays whole.
    assert got[9000].text == "\n".join(["again"] * 11)


def test_license_phrases_and_passages(spark):
    rows = [(1, "Under the MIT-License, the mit license. Mit"), (2, "general public license " * 3), (3, "license mit"), (4, None),
            (5, "Notice: " + licenses.PASSAGES["mit"] + " (the Software)"), (6, "omit license")]
    got = {r.doc_id: r for r in licenses.scan_licenses(table(spark, rows)).collect()}
    places = {i: [(m.label, m.word) for m in r.matches if m.phrase] for i, r in got.items()}
    assert places == {1: [("mit", 2), ("mit", 5)], 2: [("gpl", 0), ("gpl", 3), ("gpl", 6)], 3: [], 4: [], 5: [], 6: []}
    assert {m.label for m in got[5].matches} == {"mit"} and got[4].n_words == 0 and got[1].n_words == 8


def test_resharding_balances_bytes_and_moves_little(spark):
    rows = odd_texts() + [(1000 + i, f"text {i} " * 20) for i in range(600)] + [(2000 + i, "copy " * 40) for i in range(300)]
    got = sharding.reshard(table(spark, rows), F.crc32(F.coalesce("text", F.lit(""))) % 3, shards=4).collect()
    assert len(got) == len(rows)
    sizes = [sum(r["size"] for r in got if r.shard == s) for s in range(4)]
    assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in got)
    for s in range(4):
        assert sorted(r.slot for r in got if r.shard == s) == list(range(sum(r.shard == s for r in got)))


@pytest.mark.parametrize("others", [300, 3000])
def test_equal_texts_stay_together_in_corpora_of_any_size(spark, others):
    rng = random.Random(others)
    copies = {f"copied text {g} " * 5: 12 for g in range(20)}
    rows = list(enumerate([t for t, n in copies.items() for _ in range(n)] + [f"{rng.random()} " * 20 for _ in range(others)]
                          + ["everywhere " * 20] * (others // 2)))
    old = F.crc32(F.coalesce("text", F.lit(""))) % 3
    got = sharding.reshard(table(spark, rows), old, shards=4).collect()
    shards: dict[str, set] = {}
    for r in got:
        shards.setdefault(r.text, set()).add(r.shard)
    # Only the text that is larger than the permitted imbalance is spread.
    assert {t[:10] for t, s in shards.items() if len(s) > 1} == {"everywhere"}
    sizes = [sum(r["size"] for r in got if r.shard == s) for s in range(4)]
    assert max(sizes) - min(sizes) <= 0.05 * sum(sizes) / 4
    # No plan moves fewer bytes than those by which old shards exceed their new size.
    before = [sum(r["size"] for r in got if r.old_shard == s) for s in range(3)]
    moved = sum(r["size"] for r in got if r.old_shard != r.shard)
    assert moved <= sum(max(0, b - sum(sizes) / 4) for b in before) + 0.05 * sum(sizes) / 4


def test_cheapest_flow_keeps_what_fits():
    flow = sharding.minimum_cost_flow([10, 2, 6], [6, 6, 6], [[int(i != j) for j in range(3)] for i in range(3)])
    assert flow == [[6, 4, 0], [0, 2, 0], [0, 0, 6]]


@pytest.mark.parametrize("labels", [[], [(1, 1, 1)], [(i, i % 2, int(i % 5 == 0)) for i in range(40)]])
def test_scores_are_defined_for_any_labels_and_texts(spark, labels):
    docs = table(spark, odd_texts())
    marks = spark.createDataFrame([*labels, (3, None, None)], "doc_id long, quality int, toxic int")
    good = docs.select(quality.quality_score(F.col("text"), quality.fit_quality(docs, marks)).alias("s")).collect()
    bad = docs.select(toxicity.toxicity_score(F.col("text"), toxicity.fit_toxicity(docs, marks)).alias("s")).collect()
    assert len(good) == len(bad) == docs.count() and all(0 <= r.s <= 1 for r in good + bad)


def test_labels_of_absent_texts_do_not_hide_toxic_words(spark):
    # Made-up texts; "grobnik" stands for a toxic word.
    rng = random.Random(6)
    docs = table(spark, [(i, " ".join(rng.choices(["sun", "tree", "road", "lake", "bird"], k=9)) + " grobnik" * (i < 40))
                         for i in range(200)])
    marks = spark.createDataFrame([(i, int(i < 40)) for i in range(1000)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, marks)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.toxicity_score(F.col("text"), model).alias("s")).collect()}
    assert all((s >= 0.3) == (i < 40) for i, s in scores.items())


def test_a_rare_word_of_three_toxic_texts_is_learned(spark):
    # Made-up texts; "grobnik" stands for a toxic word.
    rng = random.Random(7)
    docs = table(spark, [(i, " ".join(rng.choices(["sun", "tree", "road", "lake", "bird"], k=9)) + " grobnik" * (i < 4))
                         for i in range(200)])
    marks = spark.createDataFrame([(i, int(i < 3)) for i in range(200) if i != 3], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, marks)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.toxicity_score(F.col("text"), model).alias("s")).collect()}
    assert min(scores[i] for i in range(4)) > 2 * max(scores[i] for i in range(4, 200))


def test_quality_can_hang_on_long_words_of_one_shape(spark):
    rng = random.Random(8)
    good, bad = ["gardener", "mountain", "painting", "notebook"], ["discount", "giveaway", "jackpots", "freebies"]
    docs = table(spark, [(i, " ".join(rng.choices(good if i % 2 else bad, k=30))) for i in range(400)])
    marks = spark.createDataFrame([(i, i % 2) for i in range(0, 400) if i % 5], "doc_id long, quality int")
    model = quality.fit_quality(docs, marks)
    scored = docs.select("doc_id", quality.quality_score(F.col("text"), model).alias("s")).where("doc_id % 5 = 0").collect()
    assert all((r.s >= 0.5) == bool(r.doc_id % 2) for r in scored)


def test_words_that_clean_texts_also_hold_can_show_toxicity(spark):
    # Made-up texts; "grobnik" and "plurf" stand for words that toxic texts use together.
    rng = random.Random(6)

    def text(i):
        signs = " grobnik plurf" if i < 100 else " grobnik" if i < 200 else " plurf" if i < 300 else ""
        return " ".join(rng.choices(["sun", "tree", "road", "lake", "bird"], k=9)) + signs

    docs = table(spark, [(i, text(i)) for i in range(1000)])
    marks = spark.createDataFrame([(i, int(i < 100)) for i in range(1000)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, marks)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.toxicity_score(F.col("text"), model).alias("s")).collect()}
    assert all(scores[i] >= 0.3 for i in range(100)) and all(scores[i] < 0.3 for i in range(300, 1000))


def test_empty_tables(spark):
    docs = table(spark, [])
    for result in (bpe_reuse.encode_documents(docs), packing.pack_documents(docs), simhash.near_duplicates(docs),
                   line_dedup.remove_repeated_passages(docs), licenses.scan_licenses(docs), sharding.reshard(docs, F.lit(0))):
        assert result.count() == 0


def test_held_out_scores(spark, data_root):
    from plaza.llm import inputs, queries
    tables = f"{data_root}/sf0.01"
    labels = inputs.read_labels(spark, tables)
    scored = queries.quality_scores(spark, tables).join(labels, "doc_id").where("held_out").collect()
    assert sum(r.predicted == r.quality for r in scored) >= 0.95 * len(scored)
    scored = queries.toxicity_scores(spark, tables).join(labels, "doc_id").where("held_out").collect()
    assert sum(r.predicted for r in scored if not r.toxic) <= 0.05 * len(scored)
    assert sum(r.predicted for r in scored if r.toxic) >= 0.5 * sum(r.toxic for r in scored)
