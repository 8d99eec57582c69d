"""Log-likelihood of whole documents under a gated recurrent language model.

Words are hashed into a table of CLASSES * MEMBERS slots, each with its own
embedding. The output softmax is factored: from its state the network predicts
the next word's class, and by a second softmax the slot within the class. Words
that share a slot split its probability by their counts over all training text.
Classes come from the word's ending and length, so that unseen words have a
fitting one as well. The network is plain numpy, trained by backpropagation
through windows of a document; its state passes from window to window until the
document ends.

Counts of a corpus-wide vocabulary never meet in one place: words are dealt
into buckets by hash, and each bucket's counts join the bucket's occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.text import WHITE, _LOWER_CODES, hash_spans, mix, slices, text_buffer, word_starts
from touchline.llm.tokens import first_key, sum_by_row
from touchline.session import ensure_checkpoint_dir

CLASSES = 128
MEMBERS = 128
SLOTS = CLASSES * MEMBERS
EMBEDDING = 32
STATES = 32
WINDOW = 16
LANES = 1024
BLOCK_BYTES = 12 << 20
TRAINED_RUN = 512
WARM_UP_DOCS = 1_000
RATE = 0.01
PART = 4096

_SHAPES = {
    "embedding": (SLOTS, EMBEDDING), "input": (EMBEDDING, 3 * STATES), "shift": (3 * STATES,),
    "gates": (STATES, 2 * STATES), "candidate": (STATES, STATES), "output": (STATES, CLASSES), "bias": (CLASSES,),
    "member": (CLASSES, STATES, MEMBERS), "member_bias": (CLASSES, MEMBERS),
}
_SIZE = sum(int(np.prod(s)) for s in _SHAPES.values())


def _parts(flat: np.ndarray) -> dict[str, np.ndarray]:
    """The network's matrices as views of one flat array."""
    out, at = {}, 0
    for name, shape in _SHAPES.items():
        n = int(np.prod(shape))
        out[name] = flat[at : at + n].reshape(shape)
        at += n
    return out


def new_network(counts: np.ndarray, seed: int = 0) -> np.ndarray:
    """A network that predicts slots by their training ``counts`` (ends in slot 0) until it has learned more."""
    network = np.random.default_rng(seed).normal(0, 0.1, _SIZE).astype(np.float32)
    p, table = _parts(network), counts.reshape(MEMBERS, CLASSES).T + 1.0
    p["bias"][:] = np.log(table.sum(axis=1) / table.sum())
    p["member_bias"][:] = np.log(table / table.sum(axis=1, keepdims=True))
    return network


def word_slots(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and slot of every word, and where each row's words begin and end. A hash ends in its slot, a slot in its class (not 0)."""
    data, bounds = text_buffer(column)
    starts = word_starts(data, bounds)
    white = np.append(np.flatnonzero(WHITE[data]), len(data))
    ends = np.minimum(white[np.searchsorted(white, starts)], bounds[np.searchsorted(bounds, starts, "right")]) if len(starts) else starts
    size = np.minimum(ends - starts, 3).astype(np.uint64)
    last = _LOWER_CODES[data[ends - 1]] if len(starts) else np.zeros(0, np.uint64)
    before = np.where(size > 1, _LOWER_CODES[data[np.maximum(ends - 2, 0)]], 0).astype(np.uint64) if len(starts) else last
    kind = mix(last + before * np.uint64(3) + size) % np.uint64(CLASSES - 1) + np.uint64(1)
    hashes = (hash_spans(data, starts, _LOWER_CODES) & ~np.uint64(CLASSES - 1)) | kind
    return hashes, (hashes & np.uint64(SLOTS - 1)).astype(np.int64), np.searchsorted(starts, bounds)


def _lanes(slots: np.ndarray, bounds: np.ndarray, run: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whole documents, each closed by an end (slot 0), dealt into parallel lanes.

    Returns the slots, those before them (0 where a document begins) and each
    token's row (-1: filling). With ``run``, a lane may also begin inside a
    document, at every ``run``-th token.
    """
    n = len(bounds) - 1
    rows = np.repeat(np.arange(n), np.diff(bounds) + 1)
    stream = np.zeros(len(slots) + n, np.int64)
    stream[np.arange(len(slots)) + np.repeat(np.arange(n), np.diff(bounds))] = slots
    starts = bounds[:-1] + np.arange(n)
    if run:
        starts = np.union1d(starts, np.arange(0, len(stream), run))
    cuts = np.unique(np.append(starts[np.searchsorted(starts, np.linspace(0, starts[-1], min(LANES, len(starts))))], len(stream)))
    size = np.diff(cuts)
    lane = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(stream)) - cuts[lane], lane
    tokens, before, owner = (np.full((int(size.max()), len(size)), empty) for empty in (0, 0, -1))
    tokens[place], before[place], owner[place] = stream, np.append(0, stream[:-1]), rows
    return tokens, before, owner


def _forward(p: dict, before: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, list]:
    """States after each step of a window, and what its backward pass needs; a document's first word finds an empty state."""
    states, kept = np.empty((len(before), *state.shape), np.float32), []
    sent = p["embedding"][before] @ p["input"] + p["shift"]
    for t, (x, own) in enumerate(zip(before, sent, strict=True)):
        state = state * (x > 0).astype(np.float32)[:, None]
        gates = 1 / (1 + np.exp(-(own[:, : 2 * STATES] + state @ p["gates"])))
        update, reset = gates[:, :STATES], gates[:, STATES:]
        new = np.tanh(own[:, 2 * STATES :] + (reset * state) @ p["candidate"])
        kept.append((state, update, reset, new))
        state = states[t] = new + update * (state - new)
    return states, kept


def _class_odds(p: dict, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Odds of every class after each state, and their sums. States lie within 1, so the exponents are bounded by the weights."""
    odds = states.reshape(-1, STATES) @ p["output"]
    odds += p["bias"]
    np.exp(odds, out=odds)
    return odds, odds @ np.ones(CLASSES, np.float32)


def _member_odds(p: dict, states: np.ndarray, slots: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each class among ``slots``: the class, its tokens' places and members, the odds of all its members, and their sums. An end is alone in its class."""
    kinds = slots % CLASSES
    order = np.argsort(kinds, kind="stable")
    ends = np.searchsorted(kinds[order], np.arange(CLASSES + 1))
    for kind in range(1, CLASSES):
        if len(at := order[ends[kind] : ends[kind + 1]]):
            odds = np.exp(states[at] @ p["member"][kind] + p["member_bias"][kind])
            yield kind, at, slots[at] // CLASSES, odds, odds @ np.ones(MEMBERS, np.float32)


def _gradient(p: dict, before: np.ndarray, tokens: np.ndarray, real: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient of a window's mean loss, cut off at its start, and the last state."""
    flat = np.zeros(_SIZE, np.float32)
    g = _parts(flat)
    states, kept = _forward(p, before, state)
    error, total = _class_odds(p, states)
    error /= total[:, None]
    flat_states, slots, share = states.reshape(-1, STATES), tokens.ravel(), np.float32(1 / max(int(real.sum()), 1))
    error[np.arange(tokens.size), slots % CLASSES] -= 1
    error *= real.reshape(-1, 1) * share
    g["output"][:] = flat_states.T @ error
    g["bias"][:] = error.sum(axis=0)
    each, back = error @ p["output"].T, np.zeros_like(state)
    for kind, at, member, odds, total in _member_odds(p, flat_states, slots):
        odds /= total[:, None]
        odds[np.arange(len(at)), member] -= 1
        odds *= share
        g["member"][kind] = flat_states[at].T @ odds
        g["member_bias"][kind] = odds.sum(axis=0)
        each[at] += odds @ p["member"][kind].T
    each = each.reshape(states.shape)
    sent = np.empty((*before.shape, 3 * STATES), np.float32)
    for t in range(len(before) - 1, -1, -1):
        old, update, reset, new = kept[t]
        back = back + each[t]
        d_new = back * (1 - update) * (1 - new * new)
        d_held = d_new @ p["candidate"].T
        d_gates = np.concatenate([back * (old - new) * update * (1 - update), d_held * old * reset * (1 - reset)], axis=1)
        g["candidate"] += (reset * old).T @ d_new
        g["gates"] += old.T @ d_gates
        sent[t, :, : 2 * STATES], sent[t, :, 2 * STATES :] = d_gates, d_new
        back = (back * update + d_held * reset + d_gates @ p["gates"].T) * (before[t] > 0)[:, None]
    sent, entered = sent.reshape(-1, 3 * STATES), before.ravel()
    g["input"][:] = p["embedding"][entered].T @ sent
    g["shift"][:] = sent.sum(axis=0)
    order = np.argsort(entered, kind="stable")
    slots, firsts = np.unique(entered[order], return_index=True)
    g["embedding"][slots] = np.add.reduceat((sent @ p["input"].T)[order], firsts)
    return flat, states[-1]


class Trainer:
    """Trains a network by Adam steps, one for each window."""

    def __init__(self, network: np.ndarray, rate: float = RATE):
        self.network, self.rate, self.steps, self.tokens = network.copy(), rate, 0, 0
        self.mean, self.square = np.zeros(_SIZE, np.float32), np.zeros(_SIZE, np.float32)

    def train(self, column: pa.Array) -> None:
        """One pass over a column of whole texts."""
        _, slots, bounds = word_slots(column)
        # Long texts train as runs side by side; each starts with an empty state but knows the word before it.
        tokens, before, owner = _lanes(slots, bounds, TRAINED_RUN)
        state = np.zeros((tokens.shape[1], STATES), np.float32)
        for t in range(0, len(tokens), WINDOW):
            live = np.flatnonzero(owner[t] >= 0)
            at = slice(t, t + WINDOW)
            slope, state[live] = _gradient(_parts(self.network), before[at, live], tokens[at, live], owner[at, live] >= 0, state[live])
            self.steps += 1
            self.mean += 0.1 * (slope - self.mean)
            self.square += 0.01 * (slope * slope - self.square)
            scale = self.rate * np.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps)
            self.network -= (scale * self.mean / (np.sqrt(self.square) + 1e-8)).astype(np.float32)
        self.tokens += len(slots) + len(bounds) - 1


def slot_scores(network: np.ndarray, slots: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Log10 probability of each row's slots, its end included."""
    p = _parts(network)
    tokens, before, owner = _lanes(slots, bounds)
    state, total = np.zeros((tokens.shape[1], STATES), np.float32), np.zeros(len(bounds) - 1)
    for t in range(0, len(tokens), WINDOW):
        live = np.flatnonzero(owner[t] >= 0)
        own, at = tokens[t : t + WINDOW, live].ravel(), owner[t : t + WINDOW, live].ravel()
        states, _ = _forward(p, before[t : t + WINDOW, live], state[live])
        state[live] = states[-1]
        odds, whole = _class_odds(p, states)
        shares = np.log(odds[np.arange(len(own)), own % CLASSES] / whole)
        for _, place, member, odds, whole in _member_odds(p, states.reshape(-1, STATES), own):
            shares[place] += np.log(odds[np.arange(len(place)), member] / whole)
        total += np.bincount(at[at >= 0], shares[at >= 0], len(total))
    return total / np.log(10)


def train_network(texts: DataFrame, network: np.ndarray) -> np.ndarray:
    """Train ``network`` on the whole ``text`` column: a start on at most WARM_UP_DOCS texts, then a pass over all in parallel.

    Each task of the pass trains its own copy on its texts; the mean of the
    copies, weighted by their tokens, is the result.
    """

    def copies(network: np.ndarray, passes: int, rate: float):
        def run(batches):
            own = Trainer(network, rate)
            held = slices(batches, limit=BLOCK_BYTES)
            for batch in held if passes == 1 else list(held) * passes:
                own.train(batch.column("text"))
            if own.tokens:
                parts = [own.network[i : i + PART].tobytes() for i in range(0, _SIZE, PART)]
                yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array([own.tokens] * len(parts)), pa.array(parts, pa.binary())], names=["part", "tokens", "weights"])

        return run

    def averaged(rows: pa.Table) -> pa.Table:
        tokens = rows.column("tokens").to_numpy()
        total = sum(np.frombuffer(w.as_buffer(), np.float32) * float(n) for w, n in zip(rows.column("weights"), tokens, strict=True))
        return pa.table({"part": rows.column("part")[:1], "tokens": [int(tokens.sum())], "weights": [(total / tokens.sum()).astype(np.float32).tobytes()]})

    def mean(rows: DataFrame, network: np.ndarray) -> np.ndarray:
        found = sorted(rows.groupBy("part").applyInArrow(averaged, kind).select("part", "weights").collect())
        return np.frombuffer(b"".join(r["weights"] for r in found), np.float32) if found else network

    kind = "part int, tokens long, weights binary"
    start = texts.orderBy(F.xxhash64("text"), "text").limit(WARM_UP_DOCS).coalesce(1)
    network = mean(start.mapInArrow(copies(network, 6, RATE), kind), network)
    return mean(texts.mapInArrow(copies(network, 1, RATE / 10), kind), network)


def _bucketed(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's part of the sorted ``hashes`` begins and ends."""
    edges = (np.arange(1, buckets) * (2**64 // buckets)).astype(np.uint64)
    return np.concatenate([[0], np.searchsorted(hashes, edges), [len(hashes)]])


def _counted(buckets: int):
    """Distinct words of each block of texts with their counts, a row for each bucket."""

    def run(batches):
        for batch in slices(batches, limit=BLOCK_BYTES):
            hashes, counts = np.unique(word_slots(batch.column("text"))[0], return_counts=True)
            ends = _bucketed(hashes, buckets)
            filled = np.flatnonzero(np.diff(ends))
            parts = [[a[ends[b] : ends[b + 1]].tobytes() for b in filled] for a in (hashes, counts)]
            yield pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), *(pa.array(p, pa.binary()) for p in parts)], names=["bucket", "words", "counts"])

    return run


def _summed(rows: pa.Table) -> pa.Table:
    """One row for a bucket: its distinct words and their counts, and how many words and tokens each of their slots has."""
    words = np.concatenate([np.frombuffer(w.as_buffer(), np.uint64) for w in rows.column("words")])
    counts = np.concatenate([np.frombuffer(c.as_buffer(), np.int64) for c in rows.column("counts")])
    words, at = np.unique(words, return_inverse=True)
    counts = np.bincount(at, counts, len(words)).astype(np.int64)
    slots, at = np.unique((words & np.uint64(SLOTS - 1)).astype(np.int64), return_inverse=True)
    sums = {"slots": slots, "n_words": np.bincount(at), "n_tokens": np.bincount(at, counts).astype(np.int64)}
    return pa.table({"bucket": rows.column("bucket")[:1], "words": [words.tobytes()], "counts": [counts.tobytes()]} | {name: [v.tolist()] for name, v in sums.items()})


_ROWS = "key long, bucket int, own binary, ends binary, places binary, doc_id long, held_out boolean, n_words long, slots_score double"


def _occurrences(buckets: int, network: np.ndarray):
    """A row for each document with its slots' score, in any bucket; and per block and bucket the distinct words with their documents."""

    def run(batches):
        for block, batch in enumerate(slices(batches, limit=BLOCK_BYTES)):
            hashes, slots, bounds = word_slots(batch.column("text"))
            n, key = batch.num_rows, first_key(block)
            empty = pa.nulls(n, pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(n) + key), pa.array(np.arange(n) % buckets, pa.int32()), empty, empty, empty, batch.column("doc_id"), batch.column("held_out"), pa.array(np.diff(bounds)), pa.array(slot_scores(network, slots, bounds))],
                names=[c.split()[0] for c in _ROWS.split(", ")],
            )
            order = np.argsort(hashes, kind="stable")
            rows = np.repeat(np.arange(n, dtype=np.uint16), np.diff(bounds))[order]
            words, begins = np.unique(hashes[order], return_index=True)
            cuts, begins = _bucketed(words, buckets), np.append(begins, len(rows))
            filled = np.flatnonzero(np.diff(cuts))
            own, ends, places = [], [], []
            for b in filled:
                low, high = cuts[b], cuts[b + 1]
                own.append(words[low:high].tobytes())
                ends.append((begins[low + 1 : high + 1] - begins[low]).astype(np.uint32).tobytes())
                places.append(rows[begins[low] : begins[high]].tobytes())
            m = len(filled)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(m, key)), pa.array(filled, pa.int32()), pa.array(own, pa.binary()), pa.array(ends, pa.binary()), pa.array(places, pa.binary()), pa.nulls(m, pa.int64()), pa.nulls(m, pa.bool_()), pa.nulls(m, pa.int64()), pa.nulls(m, pa.float64())],
                names=[c.split()[0] for c in _ROWS.split(", ")],
            )

    return run


_SCORED = "key long, doc_id long, held_out boolean, n_words long, slots_score double, known double, logs double, own double"


def _looked_up(shares: np.ndarray):
    """Document rows as they are; and per document its known words, the log10 of their counts plus one, and of their shares of their slots."""

    def sums(batch):
        for own, ends, places, words, counts, key in zip(*(batch.column(c) for c in ("own", "ends", "places", "words", "counts", "key")), strict=True):
            own, ends, places = (np.frombuffer(v.as_buffer(), k) for v, k in ((own, np.uint64), (ends, np.uint32), (places, np.uint16)))
            count = np.zeros(len(own), np.int64)
            if words.is_valid:
                words, counts = np.frombuffer(words.as_buffer(), np.uint64), np.frombuffer(counts.as_buffer(), np.int64)
                at = np.minimum(np.searchsorted(words, own), len(words) - 1)
                count = np.where(words[at] == own, counts[at], 0)
            logs, times = np.log10(count + 1), np.diff(ends, prepend=np.uint32(0))
            values = (count > 0).astype(float), logs, logs - shares[(own & np.uint64(SLOTS - 1)).astype(np.int64)]
            rows, at = np.unique(places, return_inverse=True)
            yield rows.astype(np.int64) + key.as_py(), *(np.bincount(at, np.repeat(v, times), len(rows)) for v in values)

    def run(batches):
        names = [c.split()[0] for c in _SCORED.split(", ")]
        for batch in batches:
            documents = batch.filter(batch.column("own").is_null())
            n = documents.num_rows
            yield pa.RecordBatch.from_arrays([*(documents.column(c) for c in names[:5]), *(pa.nulls(n, pa.float64()) for _ in range(3))], names=names)
            for keys, *values in sum_by_row(sums(batch.filter(batch.column("own").is_valid()))):
                m = len(keys)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.nulls(m, pa.int64()), pa.nulls(m, pa.bool_()), pa.nulls(m, pa.int64()), pa.nulls(m, pa.float64()), *map(pa.array, values)], names=names)

    return run


def document_scores(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score all whole texts by a model of those for which ``held_out`` is not true.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score and
    score, one row for each row of ``docs``. Tokens are words with A-Z
    lower-cased and one end; a null or empty text is an end alone. Both scores
    are log10 probabilities of all tokens: base_score by their counts, plus one,
    over all training tokens, score by the language model. Null ids and repeated
    rows come back as they are; columns other than doc_id and text only serve
    ``held_out``.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    texts = rows.where("not held_out").select("text")
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    kind = "bucket int, words binary, counts binary"
    totals = texts.mapInArrow(_counted(buckets), kind).groupBy("bucket").applyInArrow(_summed, f"{kind}, slots array<long>, n_words array<long>, n_tokens array<long>").checkpoint()
    held = totals.select(F.explode(F.arrays_zip("slots", "n_words", "n_tokens")).alias("n")).groupBy("n.slots").agg(F.sum("n.n_words").alias("words"), F.sum("n.n_tokens").alias("tokens"))
    words, tokens = np.zeros(SLOTS), np.zeros(SLOTS)
    for slot, n_words, n_tokens in held.collect():
        words[slot], tokens[slot] = n_words, n_tokens
    ends = texts.count()
    all_tokens, distinct = int(tokens.sum()) + ends, int(words.sum()) + (ends > 0)
    # No word is in slot 0, which stands for the end.
    network = train_network(texts, new_network(tokens + ends * (np.arange(SLOTS) == 0)))

    each = (
        rows.mapInArrow(_occurrences(buckets, network), _ROWS)
        .join(totals.select("bucket", "words", "counts"), "bucket", "left")
        .mapInArrow(_looked_up(np.log10(words + tokens + 1)), _SCORED)
        .groupBy("key")
        .agg(*(F.max(c).alias(c) for c in ("doc_id", "held_out", "n_words", "slots_score")), *(F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("known", "logs", "own")))
    )
    n_tokens = F.col("n_words") + 1
    return each.select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        (F.round("known").cast("long") + int(ends > 0)).alias("n_known"),
        F.lit(all_tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + float(np.log10(ends + 1)) - n_tokens * float(np.log10(all_tokens + distinct + 1))).alias("base_score"),
        (F.col("slots_score") + F.col("own")).alias("score"),
    )
