"""Language-model scores from a hierarchical Pitman-Yor process over words.

Each pair of words has a Chinese restaurant, whose customers are the words that
follow it.  Its tables are customers of the restaurant for the second word alone,
whose tables are customers of one restaurant for all words.  There, a word's first
table, and each further one, is drawn from a spelling model: restaurants for the
preceding one to three bytes, whose tables are customers of the restaurant for one
byte less, down to a uniform choice.  Seats are sampled by Gibbs sweeps, each word
or byte given all others, and predictive probabilities are averaged over the sweeps.

The spelling model has a fixed size.  Counts of words and of their contexts grow with
the corpus: texts are dealt into blocks, and each block asks for what it has, once for
each distinct word and run of three.  Contexts are dealt by their last word, so both
of a word's context restaurants are in one task.  A very frequent word has several
restaurants, one for each class of words before it, so that no task gets all of its
contexts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgraph.llm.components import spread
from reelgraph.llm.words import mix, word_spans
from reelgraph.session import brief_shuffles

BLOCK_BYTES = 4_000_000
# Contexts are counted, and texts are scored, in so many turns, each for a part of the
# buckets or blocks.  Shuffle files are deleted after each turn, which saves disk space.
TURNS = 2
# Texts of about so many characters are split into words at a time.
SLICE = 1_000_000
# Restaurants for one, two and three preceding bytes.  Each has as many branches
# as given here; longer contexts that share a branch share its restaurant.
BRANCHES = (256, 16, 4)
DISCOUNT, STRENGTH = 0.5, 1.0
WORD_DISCOUNT, WORD_STRENGTH = 0.75, 10.0
CONTEXT_DISCOUNT, CONTEXT_STRENGTH = 0.8, 2.0
SWEEPS, BURN_IN = 8, 3
_END = np.uint64(0x9E3779B97F4A7C15)
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def _distinct(texts: list[str | None], learn: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[bytes], list[np.ndarray]]:
    """Sorted word hashes of a block, how often its texts to learn from have
    each, the words, and each text's words as places in that list.  The end of a
    text is a word without letters."""
    spans, raws = [], []
    for text in texts:
        raws.append((text or "").encode("utf-8", "surrogatepass").translate(_LOWER))
        spans.append(word_spans(raws[-1]))
    size = np.array([len(h) + 1 for h, _, _ in spans])
    names, first, at = np.unique(
        np.concatenate([np.append(h, _END) for h, _, _ in spans]), return_index=True, return_inverse=True
    )
    counts = np.bincount(at[np.repeat(learn, size)], minlength=len(names))
    from_ = np.concatenate(([0], np.cumsum(size)))
    text_of = np.searchsorted(from_, first, side="right") - 1
    words = []
    for place, k in zip(first - from_[text_of], text_of):
        _, start, end = spans[k]
        words.append(raws[k][start[place] : end[place]] if place < len(start) else b"")
    return names, counts, words, np.split(at, from_[1:-1])


def _cells(words: list[bytes]) -> tuple[list[np.ndarray], np.ndarray]:
    """For each byte of the words and each word's end (a zero): its restaurant for
    no, one, two and three preceding bytes, and the byte."""
    data = np.frombuffer(b"\0".join(words) + b"\0", np.uint8).astype(np.int64)
    size = np.array([len(w) + 1 for w in words])
    place = np.arange(len(data)) - np.repeat(np.cumsum(size) - size, size)
    rooms = [np.zeros(len(data), np.int64)]
    for back, branches in enumerate(BRANCHES, 1):
        before = np.where(place >= back, np.roll(data, back), 0)
        rooms.append(rooms[-1] * branches + (before if back == 1 else before * 0x9E3779B1 % 65521 % branches))
    return rooms, data


def _seat(counts: np.ndarray, base: np.ndarray, drawn: np.random.Generator, discount: float, pull: np.ndarray) -> np.ndarray:
    """Tables of each dish after all of its customers sat down one by one.

    A customer opens a table with weight ``pull`` (strength and tables of the
    restaurant) times ``base`` (the parent's probability of the dish).  Of many
    customers, an eighth is seated at a time."""
    tables, seated = np.minimum(counts, 1).astype(np.float64), np.minimum(counts, 1).astype(np.int64)
    left = np.flatnonzero(counts > 1)
    while len(left):
        more = np.minimum(np.maximum(1, seated[left] // 8), counts[left] - seated[left])
        fresh = pull[left] * base[left]
        tables[left] += drawn.binomial(more, fresh / (fresh + seated[left] - discount * tables[left]))
        seated[left] += more
        left = left[seated[left] < counts[left]]
    return tables


def fit_spelling(counts: np.ndarray, seed: int = 1) -> list[tuple[np.ndarray, np.ndarray]]:
    """From the customers of the largest contexts' restaurants (restaurant by
    byte): for each context length, the averaged own part of the probability of
    each byte, and the part left to the parent."""
    drawn = np.random.default_rng(seed)
    rooms = [int(np.prod(BRANCHES[:k])) for k in range(len(BRANCHES) + 1)]
    mean = [(np.zeros((r, 256)), np.zeros(r)) for r in rooms]
    base = [np.full((r, 256), 1 / 256) for r in rooms]
    total = [np.ones(r) for r in rooms]
    for sweep in range(SWEEPS):
        own, seats = counts, []
        for level in range(len(rooms) - 1, -1, -1):
            room, dish = np.nonzero(own)
            tables = np.zeros_like(own)
            pull = (STRENGTH + DISCOUNT * total[level])[room]
            tables[room, dish] = _seat(own[room, dish], base[level][room, dish], drawn, DISCOUNT, pull)
            total[level] = tables.sum(axis=1)
            seats.append((own, tables))
            if level:
                own = tables.reshape(rooms[level - 1], -1, 256).sum(axis=1).astype(np.int64)
        parent = np.full((1, 256), 1 / 256)
        for level, (own, tables) in enumerate(reversed(seats)):
            if level:
                parent = np.repeat(parent, BRANCHES[level - 1], axis=0)
            base[level] = parent
            whole = STRENGTH + own.sum(axis=1)
            told, rest = (own - DISCOUNT * tables) / whole[:, None], (STRENGTH + DISCOUNT * total[level]) / whole
            parent = told + rest[:, None] * parent
            if sweep >= BURN_IN:
                mean[level][0][:] += told / (SWEEPS - BURN_IN)
                mean[level][1][:] += rest / (SWEEPS - BURN_IN)
    return [(a.astype(np.float32), b.astype(np.float32)) for a, b in mean]


def _spelled(words: list[bytes], model: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Natural logarithm of each word's probability in the spelling model."""
    rooms, data = _cells(words)
    chance = np.full(len(data), 1 / 256)
    for room, (told, rest) in zip(rooms, model):
        chance = told[room, data] + rest[room] * chance
    ends = np.cumsum([len(w) + 1 for w in words])
    return np.diff(np.concatenate(([0.0], np.cumsum(np.log(chance))[ends - 1])))


def _slices(texts: pa.Array) -> Iterator[list[str | None]]:
    """The texts of a batch, about SLICE characters at a time."""
    part, size = [], 0
    for text in texts:
        part.append(text.as_py())
        size += len(part[-1] or "")
        if size >= SLICE:
            yield part
            part, size = [], 0
    if part:
        yield part


def _training_counts(docs: DataFrame, blocks: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Customers of the spelling model, to which each task brings each of its distinct
    words once; and the hashes of words that make up more than a fourth of a block's
    share of the corpus, with the number of restaurants each gets."""
    cells, parts = int(np.prod(BRANCHES)) * 256, 64

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, met, often, tokens = np.zeros(cells, np.int32), np.zeros(0, np.uint64), [], 0
        for batch in batches:
            for texts in _slices(batch.column(0)):
                names, counts, words, _ = _distinct(texts, np.ones(len(texts), bool))
                place = np.searchsorted(met, names)
                fresh = np.flatnonzero(np.append(met, np.uint64(0))[place] != names)
                if len(fresh):
                    rooms, data = _cells([words[k] for k in fresh])
                    np.add.at(total, rooms[-1] * 256 + data, 1)
                    met = np.insert(met, place[fresh], names[fresh])
                tokens += int(counts.sum())
                frequent = counts * 8 * blocks > counts.sum()
                often.append((names[frequent], counts[frequent]))
                if len(often) > 50:
                    often = [_summed(often)]
        names, counts = _summed(often)
        rows = [(k, x.tobytes(), b"", 0) for k, x in enumerate(np.split(total, parts))]
        rows.append((parts, counts.tobytes(), names.tobytes(), tokens))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary(), pa.int64()))],
            names=["part", "counts", "names", "tokens"],
        )

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        part, tokens, names = int(rows["part"].iloc[0]), int(rows["tokens"].sum()), b""
        if part == parts:
            found, total = _summed([(np.frombuffer(n, np.uint64), np.frombuffer(c, np.int64)) for n, c in zip(rows["names"], rows["counts"])])
            large = total * 4 * blocks > tokens
            names, total = found[large].tobytes(), -(-total[large] * 4 * blocks // tokens)
        else:
            total = np.zeros(cells // parts, np.int64)
            for x in rows["counts"]:
                total += np.frombuffer(x, np.int32)
        return pd.DataFrame({"part": [part], "counts": [total.tobytes()], "names": [names]})

    rows = docs.select("text").mapInArrow(count, "part int, counts binary, names binary, tokens long").groupBy("part")
    rows = rows.applyInPandas(add, "part int, counts binary, names binary").toPandas().sort_values("part")
    if rows.empty:
        return np.zeros((cells // 256, 256), np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    flat = np.frombuffer(b"".join(rows["counts"].iloc[:parts]), np.int64)
    return flat.reshape(-1, 256), *(np.frombuffer(rows[c].iloc[parts], t) for c, t in (("names", np.uint64), ("counts", np.int64)))


def _summed(counted: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct names of several lists with their summed counts."""
    if not counted:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    names, at = np.unique(np.concatenate([n for n, _ in counted]), return_inverse=True)
    return names, np.bincount(at, np.concatenate([c for _, c in counted]), minlength=len(names)).astype(np.int64)


def _dealt(names: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each hash, by its upper 40 bits."""
    return ((names >> np.uint64(24)) * np.uint64(buckets) >> np.uint64(40)).astype(np.int64)


def _short(chances: np.ndarray) -> np.ndarray:
    """Probabilities as 16-bit logarithms, exact to 0.02 %."""
    return np.round(np.log2(np.maximum(chances, 2.0**-31.99)) * -2048).astype(np.uint16)


def _runs(names: np.ndarray, at: np.ndarray, often: np.ndarray, rooms: np.ndarray, buckets: int) -> tuple[np.ndarray, ...]:
    """The distinct runs of three words of a block, whose words are ``names[at]``, in the
    order of their buckets: bucket, restaurant of the second word, first word and last word.
    Then the run that each word of the block ends.  Before a text there are ends."""
    end = np.searchsorted(names, _END)
    last = np.roll(at, 1)
    first = np.where(last == end, end, np.roll(at, 2))
    classes, place = np.ones(len(names), np.uint64), np.searchsorted(names, often)
    known = np.append(names, np.uint64(0))[place] == often
    classes[place[known]] = rooms[known]
    room = mix(names[last] + ((names[first] >> np.uint64(32)) * classes[last] >> np.uint64(32)))
    whole = mix(room ^ mix(names[first] + np.uint64(1))) ^ mix(names[at])
    order = np.lexsort((whole, room))  # By bucket too, as that is the upper part of the room.
    fresh = np.ones(len(order), bool)
    fresh[1:] = (whole[order][1:] != whole[order][:-1]) | (room[order][1:] != room[order][:-1])
    run_of = np.empty(len(order), np.int64)
    run_of[order] = np.cumsum(fresh) - 1
    one = order[fresh]
    return _dealt(room[one], buckets), room[one], names[first[one]], names[at[one]], run_of


def _groups(*sorted_keys: np.ndarray) -> np.ndarray:
    """Numbers the groups of equal keys, which must be sorted."""
    fresh = np.zeros(len(sorted_keys[0]), bool)
    for key in sorted_keys:
        fresh[1:] |= key[1:] != key[:-1]
    return np.cumsum(fresh)


def seat_contexts(room: np.ndarray, first: np.ndarray, word: np.ndarray, counts: np.ndarray, seed: int = 1) -> tuple[np.ndarray, ...]:
    """For runs of a second word's restaurant, a first and a last word, which may repeat
    with further counts: the averaged own part of the last word's probability after the
    two others and the part left to the restaurant for all words.  Then the words that
    have tables in the second words' restaurants, and how many."""
    drawn = np.random.default_rng(seed)
    order = np.lexsort((first, word, room))
    room, first, word = room[order], first[order], word[order]
    run, pair, single = _groups(room, word, first), _groups(room, word), _groups(room)
    heads = np.flatnonzero(np.diff(run, prepend=-1))
    pairs = np.flatnonzero(np.diff(pair, prepend=-1))
    counts = np.bincount(run, counts[order]).astype(np.int64)
    context = np.unique(single[heads].astype(np.uint64) << np.uint64(32) | first[heads], return_inverse=True)[1]
    pair_of, single_of = pair[heads], single[pairs]
    # The restaurant for all words isn't known here: a word's share of the contexts stands for it.
    words, word_of = np.unique(word[pairs], return_inverse=True)
    met = np.bincount(word_of[pair_of], counts > 0, minlength=len(words)) + 1.0
    above = (met / met.sum())[word_of]
    d, s = CONTEXT_DISCOUNT, CONTEXT_STRENGTH
    chance, own, rest = above, np.zeros(len(heads)), np.zeros(len(heads))
    all3 = np.bincount(context, counts)
    full3, full2 = np.bincount(context, counts > 0), np.bincount(single_of, np.bincount(pair_of, counts > 0) > 0)
    for sweep in range(SWEEPS):
        tables3 = _seat(counts, chance[pair_of], drawn, d, (s + d * full3)[context])
        full3 = np.bincount(context, tables3)
        guests = np.bincount(pair_of, tables3).astype(np.int64)
        tables2 = _seat(guests, above, drawn, d, (s + d * full2)[single_of])
        full2, all2 = np.bincount(single_of, tables2), np.bincount(single_of, guests)
        own2, rest2 = (guests - d * tables2) / (s + all2)[single_of], ((s + d * full2) / (s + all2))[single_of]
        chance = own2 + rest2 * above
        if sweep >= BURN_IN:
            left = ((s + d * full3) / (s + all3))[context]
            own += ((counts - d * tables3) / (s + all3)[context] + left * own2[pair_of]) / (SWEEPS - BURN_IN)
            rest += left * rest2[pair_of] / (SWEEPS - BURN_IN)
    back = np.empty(len(order), np.int64)
    back[order] = run
    tables = np.bincount(word_of, tables2, minlength=len(words)).astype(np.int64)
    return own[back].astype(np.float32), rest[back].astype(np.float32), words[tables > 0], tables[tables > 0]


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every row.

    Tokens are the words of the whole text, with A-Z in lower case, and one end;
    a null text is empty.  Only texts where ``learn`` holds are learned from.
    ``score`` is the log10 probability of the text's tokens; ``base_score`` is the
    same by word counts plus one.  Both take all words that training lacks as one
    outcome, "some new word".  ``n_known`` counts the tokens that occur in the
    training texts, which have ``train_tokens`` tokens.
    """
    docs = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size) // BLOCK_BYTES + 1
    customers, often, rooms = _training_counts(docs.where("learn"), blocks)
    model = fit_spelling(customers)
    docs = docs.withColumn("block", spread(F.col("doc_id"), F.lit(blocks)))
    lower = np.uint64(24)  # So many last bits of a word's hash aren't sent with its contexts.

    run = {"area": np.uint8, "room": np.uint16, "first": np.uint16, "high": np.uint32, "low": np.uint8, "counts": np.int32}

    def ask_contexts(rows: pd.DataFrame, turn: int) -> pd.DataFrame:
        learned = rows["learn"].to_numpy(bool)
        names, _, _, texts = _distinct(list(rows["text"]), learned)
        bucket, room, first, word, run_of = _runs(names, np.concatenate(texts), often, rooms, blocks)
        counts = np.bincount(run_of, np.repeat(learned, [len(t) for t in texts]), minlength=len(room)).astype(np.int32)
        # Few bytes are sent for each run: the restaurant's place in its bucket, whose first
        # byte hardly changes, a part of the first word's hash, and the last word.
        room = (room >> lower) * np.uint64(blocks) >> np.uint64(16)
        columns = (
            (room >> np.uint64(16)).astype(np.uint8), room.astype(np.uint16), first.astype(np.uint16),
            (word >> np.uint64(32)).astype(np.uint32), (word >> lower).astype(np.uint8), counts,
        )
        mine = bucket % TURNS == turn
        return _parcels(bucket[mine], int(rows["block"].iloc[0]), tuple(c[mine] for c in columns), list(run))

    def answer_contexts(rows: pd.DataFrame) -> pd.DataFrame:
        area, room, first, high, low, counts = (np.frombuffer(b"".join(rows[c]), t) for c, t in run.items())
        room, word = area.astype(np.uint32) << np.uint32(16) | room, high.astype(np.uint64) << np.uint64(8) | low
        bucket = int(rows["bucket"].iloc[0])
        own, rest, words, tables = seat_contexts(room, first, word, counts, bucket)
        ends = np.cumsum([len(x) for x in rows["area"]])[:-1]
        replies = pd.DataFrame({
            "block": rows["block"], "bucket": rows["bucket"],
            "one": [x.tobytes() for x in np.split(_short(own), ends)], "two": [x.tobytes() for x in np.split(_short(rest), ends)],
        })
        words = words << lower
        seated = _parcels(_dealt(words, blocks), -1, (words, tables.astype(np.int32)), ["one", "two"])
        return pd.concat([replies, seated])

    def ask(rows: pd.DataFrame) -> pd.DataFrame:
        names, counts, words, _ = _distinct(list(rows["text"]), rows["learn"].to_numpy(bool))
        columns = (names, counts.astype(np.int32), _spelled(words, model).astype(np.float32))
        return _parcels(_dealt(names, blocks), int(rows["block"].iloc[0]), columns, ["names", "counts", "spelled"])

    def answer(rows: pd.DataFrame, seated: pd.DataFrame) -> pd.DataFrame:
        names = np.frombuffer(b"".join(rows["names"]), np.uint64)
        spelled = np.frombuffer(b"".join(rows["spelled"]), np.float32)
        found, first, at = np.unique(names, return_index=True, return_inverse=True)
        counts = np.bincount(at, np.frombuffer(b"".join(rows["counts"]), np.int32)).astype(np.int64)
        # The customers of a word are its tables in the restaurants of contexts.
        guests, known = np.zeros(len(found), np.int64), np.flatnonzero(counts)
        if len(known):
            words, tables = (np.frombuffer(b"".join(seated[c]), t) for c, t in (("one", np.uint64), ("two", np.int32)))
            place = np.searchsorted(found[known] >> lower, words >> lower)
            guests[known] = np.maximum(1, np.bincount(place, tables, minlength=len(known))[: len(known)])
        drawn = np.random.default_rng(int(rows["bucket"].iloc[0]))
        base, mean, tables = np.exp(spelled[first].astype(np.float64)), np.zeros(len(found)), np.minimum(guests, 1)
        for sweep in range(SWEEPS):
            # Words are dealt by hash, so each bucket has its share of all tables.
            pull = np.full(len(found), WORD_STRENGTH + WORD_DISCOUNT * tables.sum() * blocks)
            tables = _seat(guests, base, drawn, WORD_DISCOUNT, pull)
            mean += tables * (sweep >= BURN_IN) / (SWEEPS - BURN_IN)
        own = np.maximum(guests - WORD_DISCOUNT * mean, 0).astype(np.float32)
        ends = np.cumsum([len(x) // 8 for x in rows["names"]])[:-1]
        out = pd.DataFrame({
            "block": rows["block"], "bucket": rows["bucket"], "spelled": rows["spelled"],
            "counts": [x.tobytes() for x in np.split(counts[at], ends)],
            "own": [x.tobytes() for x in np.split(own[at], ends)],
            "tokens": 0, "types": 0, "guests": 0, "seats": 0.0, "seen": 0.0,
        })
        whole = [counts.sum(), (counts > 0).sum(), guests.sum(), mean.sum(), base[counts > 0].sum()]
        for column, total in zip(("tokens", "types", "guests", "seats", "seen"), whole):
            out[column] = np.where(np.arange(len(out)) == 0, total, 0 * total)
        return out

    def contexts_of(turn: int) -> DataFrame:
        asked = docs.groupBy("block").applyInPandas(
            lambda rows: ask_contexts(rows, turn), "bucket long, block long, " + ", ".join(f"{c} binary" for c in run))
        return asked.groupBy("bucket").applyInPandas(answer_contexts, "block long, bucket long, one binary, two binary").checkpoint()

    with brief_shuffles(docs.sparkSession):
        contexts = reduce(DataFrame.union, [contexts_of(turn) for turn in range(TURNS)])
        asked = docs.groupBy("block").applyInPandas(ask, "bucket long, block long, names binary, counts binary, spelled binary")
        replies = asked.groupBy("bucket").cogroup(contexts.where("block < 0").groupBy("bucket")).applyInPandas(
            answer,
            "block long, bucket long, spelled binary, counts binary, own binary, tokens long, types long, guests long, seats double, seen double",
        ).checkpoint()
    totals = replies.agg(*map(F.sum, ("tokens", "types", "guests", "seats", "seen"))).first()
    tokens, types, guests, seats, seen = (x or 0 for x in totals)

    def score(rows: pd.DataFrame, told: pd.DataFrame) -> pd.DataFrame:
        of_words = told["counts"].notna()
        after, told = told[~of_words].sort_values("bucket"), told[of_words].sort_values("bucket")
        counts, own, spelled = (
            np.frombuffer(b"".join(told[c]), kind).astype(np.float64)
            for c, kind in (("counts", np.int64), ("one", np.float32), ("two", np.float32))
        )
        # A word not seen in training is one outcome, "some new word".
        new = np.where(counts > 0, np.exp(spelled), max(1e-9, 1 - seen))
        alone = (own + (WORD_STRENGTH + WORD_DISCOUNT * seats) * new) / (WORD_STRENGTH + guests)
        base = np.log10((counts + 1) / (tokens + types + 1))
        names, _, _, texts = _distinct(list(rows["text"]), rows["learn"].to_numpy(bool))
        at, size = np.concatenate(texts), np.array([len(t) for t in texts])
        run_of = _runs(names, at, often, rooms, blocks)[-1]
        own, rest = (np.exp2(np.frombuffer(b"".join(after[c]), np.uint16) / -2048.0)[run_of] for c in ("one", "two"))
        added = lambda values: np.add.reduceat(values, np.cumsum(size) - size)
        return pd.DataFrame({
            "doc_id": rows["doc_id"], "n_tokens": size, "n_known": added((counts > 0).astype(np.int64)[at]),
            "train_tokens": tokens, "base_score": added(base[at]), "score": added(np.log10(own + rest * alone[at])),
        })

    told = contexts.where("block >= 0").select("block", "bucket", F.lit(None).cast("binary").alias("counts"), "one", "two")
    told = told.union(replies.select("block", "bucket", "counts", "own", "spelled"))

    def scored(turn: int) -> DataFrame:
        texts, answers = (x.where(F.col("block") % TURNS == turn).groupBy("block") for x in (docs, told))
        return texts.cogroup(answers).applyInPandas(
            score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
        ).checkpoint()

    with brief_shuffles(docs.sparkSession):
        return reduce(DataFrame.union, [scored(turn) for turn in range(TURNS)])


def _parcels(bucket: np.ndarray, block: int, columns: tuple[np.ndarray, ...], names: list[str]) -> pd.DataFrame:
    """One row for each bucket with its part of the columns, which are in the order of buckets."""
    cut = np.flatnonzero(np.diff(bucket)) + 1
    parts = zip(*(np.split(c, cut) for c in (bucket, *columns)))
    rows = [(int(b[0]), block, *(x.tobytes() for x in values)) for b, *values in parts if len(b)]
    return pd.DataFrame(rows, columns=["bucket", "block", *names])
