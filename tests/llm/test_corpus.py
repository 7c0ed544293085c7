"""Corpus operators on small rows against plain Python, with odd rows among them:
null, empty and blank texts, very long ones, copies, and columns whose names clash
with those that an operator adds.  All texts are made up for the test."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelgraph.llm.components import components
from reelgraph.llm.forest import near_vectors
from reelgraph.llm.imatch import edit_resistance
from reelgraph.llm.jaccard import similar_texts
from reelgraph.llm.jobs import added_tokens, pseudonym_key
from reelgraph.llm.language import identify_languages
from reelgraph.llm.lines import remove_repeated_lines, repeated_lines
from reelgraph.llm.lm import SLICE, _slices, score_texts, seat_contexts
from reelgraph.llm.packing import _Index, pack_documents
from reelgraph.llm.pieces import sample_pieces
from reelgraph.llm.pseudonyms import replace_personal
from reelgraph.llm import quality
from reelgraph.llm.quality import rank_quality

SCHEMA = "doc_id long, text string, lang string, n_found string, component string"
RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def _texts() -> list[str | None]:
    drawn = random.Random(3)
    words = ["".join(drawn.choices("abcdeiou", k=6)) for _ in range(400)]
    base = drawn.choices(words, k=120)
    texts: list[str | None] = [None, "", " \n\t", "one two", "one two", " ".join(drawn.choices(words, k=20_000))]
    for k in range(12):
        near = list(base)
        for _ in range(k // 2):
            near[drawn.randrange(120)] = "changed"
        texts.append(" ".join(near))
    return texts + [" ".join(drawn.choices(words, k=50)) for _ in range(10)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ("en", "fr", None)[i % 3], "x", "y") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _reached(count, links):
    least = list(range(count))
    for _ in range(count):
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_components_of_a_long_path_and_a_star(spark, monkeypatch):
    monkeypatch.setattr("reelgraph.llm.components.LAST", 0)
    links = [(k, k + 1) for k in range(40)] + [(100, 101 + k) for k in range(40)] + [(7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 141), 100)}


def test_similar_texts_against_all_pairs(docs, empty):
    sets = []
    for text in _texts():
        words = (text or "").split()
        width = min(5, len(words))
        sets.append({tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if words else set())
    links = [
        (a, b) for a in range(len(sets)) for b in range(a)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts(docs).collect()}
    assert found == {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, _reached(len(sets), links)))}
    assert similar_texts(empty).count() == 0


def test_near_vectors_against_all_pairs(spark):
    drawn = np.random.default_rng(2)
    rows = [drawn.standard_normal(8) for _ in range(60)]
    rows += [r + 0.08 * drawn.standard_normal(8) for r in rows[:30]] + [rows[0]] * 5
    labels = [k % 2 for k in range(len(rows))]
    unit = np.array([r / np.linalg.norm(r) for r in rows])
    near = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == np.array(labels)) & ~np.eye(len(rows), dtype=bool)
    odd = [(200, None, 1), (201, [0.0] * 8, 1), (202, [float("nan")] * 8, 1), (203, rows[0].tolist(), None), (204, [], 1)]
    table = spark.createDataFrame(
        [(i, r.tolist(), v) for i, (r, v) in enumerate(zip(rows, labels))] + odd, "vec_id long, embedding array<double>, label int"
    )
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(table).collect()}
    least = _reached(len(rows), list(zip(*np.nonzero(near))))
    assert found == {**{i: (int(near[i].sum()), least[i]) for i in range(len(rows))}, **{i: (0, i) for i, _, _ in odd}}
    assert near_vectors(table.limit(0)).count() == 0


def test_repeated_lines_against_all_pairs(spark):
    """Random lines with many near copies, against a comparison of all pairs."""
    draw = random.Random(5)
    base = [[draw.choice("abcdefgh") for _ in range(draw.randint(9, 14))] for _ in range(12)]
    texts = []
    for _ in range(60):
        lines = []
        for _ in range(3):
            line = list(draw.choice(base))
            for _ in range(draw.randint(0, 2)):
                at = draw.randrange(len(line))
                line[at : at + draw.randint(0, 1)] = draw.choice([[], ["x"], ["y"]])
            lines.append(line)
        texts.append(lines)

    def near(a, b):
        if a == b:
            return True
        if min(len(a), len(b)) < 10 or abs(len(a) - len(b)) > 1:
            return False
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    seen, expected = [], set()
    for doc_id, lines in enumerate(texts):
        for place, line in enumerate(lines):
            if any(near(line, other) for other in seen):
                expected.add((doc_id, place))
            seen.append(line)
    rows = [(i, "\n".join(map(" ".join, lines))) for i, lines in enumerate(texts)]
    found = repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_repeated_lines(spark, empty):
    line = "a b c d e f g h i j k"
    texts = [f"{line}\nshort", f"x\n{line}\n\n\nshort", "a b c d e f g h i j z", "a b c d e f g h i j k l m", None, "a c d e f g h i j k", ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.text, r.n_removed) for r in remove_repeated_lines(rows).collect()}
    assert found == {
        0: (texts[0], 0), 1: ("x\n\n", 2), 2: ("", 1), 3: (texts[3], 0), 4: (None, 0), 5: ("", 1), 6: ("", 0),
    }
    assert remove_repeated_lines(empty).count() == 0


def test_pseudonyms_keep_format_and_come_back(spark, docs):
    texts = [
        "pay 4539 1488 0343 6467, not 4539148803436468", "again 4539148803436467", "on 2021-03-05, not 2021-02-31",
        "call +1 (017) 555-7713 or 10.1.2.3", None, "",
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    hidden = replace_personal(rows, "k")
    found = [r.text for r in hidden.orderBy("doc_id").collect()]
    digits = found[0].split(",")[0].removeprefix("pay ")
    assert found[0].endswith(", not 4539148803436468") and digits.replace(" ", "") == found[1].removeprefix("again ")
    assert found[2].endswith(", not 2021-02-31") and not any(a == b for a, b in zip(found[:4], texts))
    assert [r.text for r in replace_personal(hidden, "k", back=True).orderBy("doc_id").collect()] == texts
    assert replace_personal(docs, "k").columns == docs.columns


def test_a_drawn_key_stays_and_a_given_one_wins(spark, monkeypatch, empty):
    monkeypatch.delenv("PSEUDONYM_KEY", raising=False)
    drawn = pseudonym_key(spark)
    assert len(drawn) == 64 and pseudonym_key(spark) == drawn
    monkeypatch.setenv("PSEUDONYM_KEY", "made up for the test")
    assert pseudonym_key(spark) == "made up for the test"
    assert replace_personal(empty, drawn).count() == 0


def test_packed_pieces_cover_every_document(docs, empty):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(RANKS.replace(".tiktoken", ".json"))
    pieces = pack_documents(docs, RANKS).collect()
    for doc_id, text in enumerate(_texts()):
        own = sorted((p.start, p.length, bytes(p.ids)) for p in pieces if p.doc_id == doc_id)
        assert [s for s, _, _ in own] == [sum(n for _, n, _ in own[:k]) for k in range(len(own))]
        ids = np.frombuffer(b"".join(x for _, _, x in own), "<u4").tolist()
        assert ids == [*whole.encode(text or "", add_special_tokens=False).ids, 1]
    for sequence in {p.sequence_id for p in pieces}:
        own = sorted((p.offset, p.length) for p in pieces if p.sequence_id == sequence)
        assert [s for s, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))] and sum(n for _, n in own) <= 2048
    assert pack_documents(empty, RANKS).count() == 0


def test_added_tokens_of_the_vocabulary_keep_their_ids(spark, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setenv("TOKENIZER_DIR", os.path.dirname(RANKS))
    whole = Tokenizer.from_file(RANKS.replace(".tiktoken", ".json"))
    texts = ["one<|endoftext|>two", "<|endoftext|>", "a <|endoftext|> b  <|endoftext|>\n\nc <|endoftext", "plain"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {p.doc_id: np.frombuffer(p.ids, "<u4").tolist() for p in pack_documents(rows, RANKS, added_tokens()).collect()}
    assert found == {k: [*whole.encode(t, add_special_tokens=False).ids, 1] for k, t in enumerate(texts)}


def test_like_documents_are_packed_together_in_a_corpus_of_many_shards(spark, monkeypatch):
    monkeypatch.setattr("reelgraph.llm.packing.SHARD_BYTES", 20_000)
    drawn = random.Random(5)
    words = ["".join(drawn.choices("abcdeioulmnrst", k=7)) for _ in range(3000)]
    texts = [" ".join(drawn.choices(words, k=100)) for _ in range(300)]
    rows = [(k, t) for k, t in enumerate(texts)] + [(1000 + k, t + " " + drawn.choice(words)) for k, t in enumerate(texts)]
    pieces = pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), RANKS).collect()
    shards = {p.doc_id: p.sequence_id >> 32 for p in pieces}
    assert len(set(shards.values())) >= 20
    assert sum(shards[k] == shards[1000 + k] for k in range(300)) >= 240


def test_packing_ranks_by_all_terms_of_a_document():
    drawn = np.random.default_rng(2)
    docs = [drawn.integers(0, 500, n) for n in drawn.integers(1, 600, 40)] + [np.arange(1000, 1100)]
    docs[0] = np.concatenate([docs[0], np.arange(2000, 2100)])
    held = np.bincount(np.concatenate([np.unique(d) for d in docs]), minlength=2100)
    weight, mean = np.log1p((len(docs) - held + 0.5) / (held + 0.5)), np.mean([len(d) for d in docs])
    index = _Index(docs, weight, mean)
    for k, doc in enumerate(docs):
        index.free[:] = np.arange(len(docs)) != k
        scores = {}
        for other in set(range(len(docs))) - {k}:
            times = [(t, np.sum(docs[other] == t)) for t in np.unique(doc)]
            scores[other] = sum(weight[t] * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(docs[other]) / mean)) for t, n in times)
        assert scores[next(index.neighbours(k))] == pytest.approx(max(scores.values()), rel=1e-5)


def test_sampled_pieces_restore_the_text(docs, empty):
    found = sample_pieces(docs, MODEL).orderBy("doc_id").collect()
    assert [r.restored for r in found] == [None if t is None else True for t in _texts()]
    assert found == sample_pieces(docs.repartition(3), MODEL).orderBy("doc_id").collect()
    assert sample_pieces(empty, MODEL).count() == 0


def test_fingerprints_of_equal_texts_are_equal(docs, empty):
    found = {r.doc_id: r for r in edit_resistance(docs).collect()}
    assert found[3].fingerprint == found[4].fingerprint and found[0].fingerprint == found[1].fingerprint
    assert len(found) == len(_texts()) and all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in found.values())
    assert edit_resistance(empty).count() == 0


def test_likelihoods_count_as_stated(docs, empty):
    found = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 2 == 0).collect()}
    split = [(t or "").split() + [None] for t in _texts()]
    known = {w for k, ws in enumerate(split) if k % 2 == 0 for w in ws}
    for k, words in enumerate(split):
        assert (found[k].n_tokens, found[k].n_known) == (len(words), sum(w in known for w in words)) and found[k].score <= 0
    assert score_texts(empty, F.lit(True)).count() == 0


def test_likelihoods_depend_on_the_order_of_words(spark):
    # Texts made up for the test: each word has two that may follow it.
    drawn, texts = random.Random(5), []
    for _ in range(60):
        word, text = drawn.randrange(100), []
        for _ in range(200):
            text.append(f"w{word}")
            word = (word * 7 + drawn.choice((1, 2))) % 100
        texts.append(text)
    rows = [(k, " ".join(t)) for k, t in enumerate(texts)] + [(100 + k, " ".join(drawn.sample(t, 200))) for k, t in enumerate(texts[:10])]
    scored = score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id").between(10, 99))
    found = {r.doc_id: r for r in scored.collect()}
    for k in range(10):
        assert found[k].base_score == pytest.approx(found[100 + k].base_score)
        assert found[k].score > found[100 + k].score + 100


def test_chances_after_two_words_add_up_to_one():
    drawn = np.random.default_rng(6)
    first, word = (x.ravel() for x in np.meshgrid(np.arange(5), np.arange(40)))
    counts = drawn.integers(0, 9, 200) * drawn.integers(0, 2, 200)
    own, rest, words, tables = seat_contexts(np.full(200, 3, np.uint32), first.astype(np.uint32), word.astype(np.uint64), counts)
    for k in range(5):
        assert len(set(rest[first == k])) == 1
        assert own[first == k].sum() + rest[first == k][0] == pytest.approx(1, abs=1e-5)
    assert set(words) == set(word[counts > 0]) and tables.min() >= 1


def test_training_texts_are_split_a_few_at_a_time():
    texts = ["a" * (SLICE // 4), None, ""] * 20
    parts = list(_slices(pa.array(texts)))
    assert sum(parts, []) == texts and all(sum(len(t or "") for t in part) <= SLICE for part in parts)


def test_learned_operators_on_held_out_documents(spark, sf01, docs, empty):
    whole, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    learn = F.col("doc_id") % 4 != 2
    told = identify_languages(whole, learn).join(whole.select("doc_id", "lang"), "doc_id").where(~learn)
    assert told.where("lang_pred = lang").count() >= 0.97 * told.count()
    ranked = rank_quality(whole, labels, learn).join(labels, "doc_id").where(~learn)
    assert ranked.where("predicted = quality").count() >= 0.95 * ranked.count()
    assert {r.lang_pred for r in identify_languages(docs, learn).where("doc_id < 3").collect()} == {"und"}
    assert rank_quality(docs, labels.limit(0), learn).count() == len(_texts())
    assert identify_languages(empty, learn).count() == 0 and rank_quality(empty, labels, learn).count() == 0


def test_quality_is_learned_from_every_labelled_text(spark, monkeypatch):
    monkeypatch.setattr(quality, "BLOCK", 50)
    monkeypatch.setattr(quality, "FEWEST", 2)
    known = spark.range(1000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 3, 0).otherwise(1).alias("quality"))
    blocks = quality._dealt(known, 997, 3).groupBy("block").agg(F.collect_set("doc_id").alias("ids")).collect()
    assert {x for r in blocks for x in r.ids} == set(range(1000))
    assert len(blocks) == 21 and all(min(r.ids) < 3 <= max(r.ids) for r in blocks)
    places = np.arange(300.0)[:, None]
    gaps = quality._gaps(np.hstack([places, places * 1000]), places[:, 0] % 10 > 0)
    assert len(gaps) == quality.PAIRS and gaps.shape[1] == 2
    x = np.random.default_rng(4).normal(size=501)
    rows = spark.createDataFrame([(float(v),) for v in x], "x double")
    for share in (0.0, 0.137, 0.5, 1.0):
        assert quality.exact_quantile(rows, share) == pytest.approx(np.quantile(x, share), abs=1e-12)
