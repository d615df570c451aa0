"""Language-model scores from a log-bilinear model trained by noise-contrastive estimation.

The neural model predicts a token from the two before it. Every word that is
not rare has a vector of its own, and so has the end of a text; the vocabulary
grows with the corpus. Rare words share one vector and are told apart by their
frequencies. A word's probability is that of its group times its share in the
group, so normalising takes two short sums instead of one over all words. All
adds up to 1 over all words, known or not, so the scores are true probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstat.llm.storage import documents_only, stored
from civicstat.llm.words import SPACED, Words, hash_words
from civicstat.session import ship_package

#: Vector of the end of a text; the words follow by frequency, and the rare ones' vector is the last.
END = 0
#: Words found less often than this are rare, and in large corpora those below
#: the root of its tokens by ``RARE_ROOT``, so that the model's size grows slower than the corpus.
RARE, RARE_ROOT = 10, 200
#: The token at the end of every text; no word has this hash but by chance.
END_HASH = 1
#: Most words whose counts travel to every executor; the counts of others are joined.
SHARED_WORDS = 300_000
#: Distinct words that a task gathers before it sends their counts on.
HELD_WORDS = 1_000_000
WIDTH, BATCH, NOISE, RATE = 24, 2_048, 64, 0.05
#: Shares of the corpus that are learned between two exchanges of what the tasks have learned.
ROUNDS = (1 / 15, 2 / 15, 4 / 15, 8 / 15)
#: Smaller corpora are learned repeatedly until the model has seen this many tokens, or so many times.
LEAST_EXAMPLES, MOST_REPEATS = 3_000_000, 500
#: Tokens that a task learns from for each row of the model, and at least. Tasks exchange the rows that they changed, so
#: this keeps the exchange small beside the corpus, and the same texts meet in a task however the files are split.
SHARD_TOKENS_A_ROW, LEAST_SHARD_TOKENS = 40, 200_000
#: Parts of the model that are merged apart; neighbouring rows are in different ones, as frequent words stand together.
SLICES = 64
#: From so many slopes on, those of a row are summed in one go.
OFTEN = 16
#: Tokens whose probabilities are computed at once, few enough for the processor's cache.
CHUNK = 512


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with one end token after each document, and the documents' first tokens."""
    first = words.first + np.arange(len(words.first))
    tokens = np.full(first[-1], END_HASH, np.uint64)
    tokens[np.arange(len(words.hashes)) + words.doc] = words.hashes
    return tokens, first


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0

    def merged() -> pa.RecordBatch:
        word, place = np.unique(np.concatenate([w for w, _ in held]), return_inverse=True)
        count = np.bincount(place, np.concatenate([n for _, n in held]))
        return pa.record_batch({"word": pa.array(word.view(np.int64)), "n": pa.array(count.astype(np.int64))})

    for words in hash_words(batches, SPACED):
        held.append(np.unique(_tokens(words)[0], return_counts=True))
        size += len(held[-1][0])
        if size > HELD_WORDS:
            yield merged()
            held, size = [], 0
    if held:
        yield merged()


def _lookup(keys: np.ndarray, values: np.ndarray, tokens: np.ndarray, missing: int) -> np.ndarray:
    """The value of every token whose hash is among the sorted keys."""
    if not len(keys):
        return np.full(len(tokens), missing, values.dtype)
    at = np.minimum(np.searchsorted(keys, tokens), len(keys) - 1)
    return np.where(keys[at] == tokens, values[at], missing)


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and the place of each value among them."""
    order = np.argsort(values)
    ordered = values[order]
    new = np.ones(len(values), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    place = np.empty(len(values), np.int64)
    place[order] = np.cumsum(new) - 1
    return ordered[new], place


def _contexts(leaves: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The second and the first token before each; before a text stand ends."""
    one, two = np.full(len(leaves), END, np.int64), np.full(len(leaves), END, np.int64)
    one[1:], two[2:] = leaves[:-1], leaves[:-2]
    second = first[:-1][np.diff(first) > 1] + 1
    one[first[:-1]], two[first[:-1]], two[second] = END, END, END
    return two, one


def group_borders(words: int) -> np.ndarray:
    """First vector of every group, and the end of the last.

    The end of a text and the rare words are groups of their own. The words
    between them, by falling frequency, are in groups that grow with the rank,
    as most tokens are frequent words.
    """
    groups = max(1, int(np.sqrt(words / 2)))
    group = (groups * np.sqrt(np.arange(words) / max(words, 1))).astype(np.int64)
    return np.concatenate([[0], 1 + np.flatnonzero(np.diff(group, prepend=-1)), [words + 1, words + 2]])


def _context_rows(table: np.ndarray, before: np.ndarray) -> np.ndarray:
    """The rows of the two words before each token, side by side."""
    return table.take(before.ravel(), axis=0).reshape(len(before), -1)


def _places(table: np.ndarray) -> np.ndarray:
    """The matrices of both places of the context, one below the other; biases take no part."""
    both = np.zeros((2, WIDTH + 1, WIDTH + 1), np.float32)
    both[:, :WIDTH] = table[-2 * WIDTH :].reshape(2, WIDTH, WIDTH + 1)
    return both.reshape(-1, WIDTH + 1)


def _query(table: np.ndarray, two: np.ndarray, one: np.ndarray) -> np.ndarray:
    """What the context expects, with a 1 for the bias."""
    query = _context_rows(table, np.stack((two, one), axis=1)) @ _places(table)
    query[:, WIDTH] = 1
    return query


def first_table(counts: np.ndarray, borders: np.ndarray, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """An untrained model, and the logarithm of each row's share of the tokens.

    Rows are the vectors of words and groups with their bias in the last
    column, then a matrix for each of the two places of the context.
    """
    share = (counts + 0.5) / (counts + 0.5).sum()
    logs = np.log(np.append(share, np.add.reduceat(share, borders[:-1]))).astype(np.float32)
    table = np.zeros((len(logs) + 2 * WIDTH, WIDTH + 1), np.float32)
    table[: len(logs), :WIDTH] = np.random.default_rng(seed).normal(0, 0.05, (len(logs), WIDTH))
    table[: len(logs), WIDTH] = logs
    table[len(logs) :, :WIDTH] = np.concatenate([np.eye(WIDTH)] * 2) * 0.5
    return table, logs


def _row_sums(row: np.ndarray, slope: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows and the summed slopes of each, rows that occur most often first."""
    bits = len(row).bit_length()
    mixed = np.sort((row << bits) + np.arange(len(row)))
    row, order = mixed >> bits, mixed & ((1 << bits) - 1)
    start = np.flatnonzero(np.concatenate(([True], row[1:] != row[:-1])))
    times = np.diff(start, append=len(row))
    rarity = OFTEN - np.minimum(times, OFTEN).astype(np.int8)
    by_times = np.argsort(rarity, kind="stable")
    start, times = start[by_times], times[by_times]
    sums = slope.take(order[start], axis=0)
    # Few rows occur often, and each of them is summed in one go. The second slopes of all others are added at once, then the third.
    more = np.cumsum(np.bincount(rarity, minlength=OFTEN))[::-1]
    often = more[-1]
    if often:
        ends = np.cumsum(times[:often])
        places = np.arange(ends[-1]) + np.repeat(start[:often] - ends + times[:often], times[:often])
        sums[:often] = np.add.reduceat(slope.take(order[places], axis=0), ends - times[:often])
    for k in range(1, OFTEN - 1):
        sums[often : more[k]] += slope.take(order[start[often : more[k]] + k], axis=0)
    return row[start], sums


def _learn(table: np.ndarray, past: np.ndarray, logs: np.ndarray, groups: np.ndarray, right: np.ndarray, two: np.ndarray,
           one: np.ndarray, false: np.ndarray) -> None:
    """One step of noise-contrastive estimation: tell the tokens ``right``, and their groups, from those of ``false``.

    ``groups`` has the row of each word's group.
    """
    n, before, places = len(right), np.stack((two, one), axis=1), _places(table)
    context = _context_rows(table, before)
    query = context @ places
    query[:, WIDTH] = 1
    own, others = np.concatenate((right, groups[right])), np.concatenate((false, groups[false]))
    own_rows, other_rows = table.take(own, axis=0).reshape(2, n, -1), table.take(others, axis=0)
    slopes = np.empty((4 * n + len(others) + 2 * WIDTH, WIDTH + 1), np.float32)
    missed = np.einsum("kij,ij->ki", own_rows, query) - (logs[own] + np.float32(np.log(NOISE))).reshape(2, n)
    missed = (np.tanh(missed / 2) - 1) / 2
    np.multiply(missed[:, :, None], query, out=slopes[: 2 * n].reshape(2, n, -1))
    towards = np.einsum("ki,kij->ij", missed, own_rows)
    half = other_rows / 2
    compared = half.copy()
    compared[:, WIDTH] -= (logs[others] + np.float32(np.log(NOISE))) / 2
    taken = query @ compared.T
    np.tanh(taken, out=taken)
    taken += 1
    towards += taken @ half
    slopes[4 * n : -2 * WIDTH] = taken.T @ query / 2
    towards[:, WIDTH] = 0
    np.matmul(towards, places.T, out=slopes[2 * n : 4 * n].reshape(n, -1))
    slopes[-2 * WIDTH :] = (context.T @ towards).reshape(2, WIDTH + 1, WIDTH + 1)[:, :WIDTH].reshape(-1, WIDTH + 1)
    row, slope = _row_sums(np.concatenate((own, before.ravel(), others, np.arange(len(table) - 2 * WIDTH, len(table)))), slopes)
    past[row] += np.einsum("ij,ij->i", slope, slope) / (WIDTH + 1)
    slope *= (RATE / np.sqrt(past[row]))[:, None]
    whole_rows = np.dtype((np.void, table.itemsize * (WIDTH + 1)))
    table.view(whole_rows)[row, 0] = (table.take(row, axis=0) - slope).view(whole_rows)[:, 0]


PART = "slice int, rows binary, learned binary"


def _slice_rows(table: np.ndarray) -> int:
    """Rows of the model in each of its slices; the last ones may have fewer."""
    return -(-len(table) // SLICES)


def _train(vocabulary, model, repeats: int):
    """Learns from the texts of a task and yields the changed rows, weighted by how much they had to learn."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, numbers, borders, logs = vocabulary.value
        table, past = (x.copy() for x in model.value)
        rng = np.random.default_rng(7)
        upto = np.cumsum(np.exp(logs[: borders[-1]].astype(np.float64)))
        groups = borders[-1] + np.repeat(np.arange(len(borders) - 1), np.diff(borders))
        for words in hash_words(batches, SPACED):
            tokens, first = _tokens(words)
            distinct, place = _distinct(tokens)
            leaves = _lookup(hashes, numbers, distinct, borders[-1] - 1)[place]
            two, one = _contexts(leaves, first)
            for _ in range(repeats):
                mixed = rng.permutation(len(leaves))
                for at in range(0, len(mixed), BATCH):
                    chosen = mixed[at : at + BATCH]
                    false = np.minimum(np.searchsorted(upto, rng.random(NOISE) * upto[-1], side="right"), len(upto) - 1)
                    _learn(table, past, logs, groups, leaves[chosen], two[chosen], one[chosen], false)
        gained = past - model.value[1]
        changed = np.flatnonzero(gained)
        changed = changed[np.argsort(changed % SLICES, kind="stable")]
        weight = gained[changed, None]
        learned = np.hstack([table[changed] * weight, weight, weight**2])
        cuts = np.searchsorted(changed % SLICES, np.arange(1, SLICES))
        yield pa.record_batch({"slice": pa.array(range(SLICES), pa.int32()),
                               "rows": pa.array([(x // SLICES).astype(np.int32).tobytes() for x in np.split(changed, cuts)], pa.binary()),
                               "learned": pa.array([x.tobytes() for x in np.split(learned, cuts)], pa.binary())})
    return run


def _add(height: int):
    """Sums what all tasks learned, slice by slice."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for key, rows, learned in zip(batch["slice"].to_pylist(), batch["rows"], batch["learned"], strict=True):
                total = totals.setdefault(key, np.zeros((height, WIDTH + 3)))
                total[np.frombuffer(rows.as_buffer(), np.int32)] += np.frombuffer(learned.as_buffer(), np.float32).reshape(-1, WIDTH + 3)
        yield pa.record_batch({"slice": pa.array(list(totals), pa.int32()),
                               "learned": pa.array([t.astype(np.float32).tobytes() for t in totals.values()], pa.binary())})
    return run


def train_bilinear(spark: SparkSession, learned: DataFrame, vocabulary, table: np.ndarray, tokens: int) -> np.ndarray:
    """The model after every text of ``learned`` has been seen.

    Each task trains a copy on the texts that it holds. After each round the
    copies are merged, every row by how much each task had to learn about it.
    """
    past, begin = np.full(len(table), 1e-6, np.float32), 0.0
    learned = learned.withColumn("key", F.xxhash64("doc_id", "text"))
    add, shard = _add(_slice_rows(table)), max(LEAST_SHARD_TOKENS, SHARD_TOKENS_A_ROW * len(table))
    for share in ROUNDS:
        wanted = share * max(1.0, LEAST_EXAMPLES / max(tokens, 1))
        place = F.pmod("key", F.lit(1_000_000)) / 1_000_000
        texts = learned if wanted >= 1 else learned.where((place >= begin % 1) & (place < begin % 1 + wanted) | (place < begin % 1 + wanted - 1))
        texts = texts.repartition(int(tokens * min(wanted, 1) / shard) + 1, "key").sortWithinPartitions("key").select("text")
        begin += wanted
        model = spark.sparkContext.broadcast((table, past))
        trained = texts.mapInArrow(_train(vocabulary, model, min(MOST_REPEATS, max(1, round(wanted)))), PART)
        parts = {r["slice"]: r["learned"] for r in trained.repartition("slice").mapInArrow(add, "slice int, learned binary").collect()}
        model.unpersist()
        if parts:
            merged = np.stack([np.frombuffer(parts[k], np.float32).reshape(-1, WIDTH + 3) for k in range(SLICES)], axis=1)
            merged = merged.reshape(-1, WIDTH + 3)[: len(table)]
            gained = merged[:, -2]
            seen = gained > 0
            table[seen] = merged[seen, :-2] / gained[seen, None]
            past[seen] += merged[seen, -1] / gained[seen]
    return table


def _log_sums(query: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Logarithm of the summed exponentials that make the probabilities of ``rows`` add up to 1."""
    ones, found = np.ones(len(rows), np.float32), np.empty(len(query), np.float32)
    space = np.empty((min(CHUNK, len(query)), len(rows)), np.float32)
    for at in range(0, len(query), CHUNK):
        some = query[at : at + CHUNK]
        logits = np.matmul(some, rows.T, out=space[: len(some)])
        with np.errstate(over="ignore", divide="ignore"):
            sums = np.log(np.exp(logits, out=logits) @ ones)
        far = np.flatnonzero(~np.isfinite(sums))
        if len(far):
            logits = query[at + far] @ rows.T
            most = logits.max(axis=1)
            sums[far] = most + np.log(np.exp(logits - most[:, None]).sum(axis=1))
        found[at : at + CHUNK] = sums
    return found


def log_probabilities(table: np.ndarray, borders: np.ndarray, leaves: np.ndarray, two: np.ndarray, one: np.ndarray) -> np.ndarray:
    """Log10 probabilities of tokens after the two before them.

    The sum over the groups depends on the context alone, and the sum over a
    group's words on context and group. Each is worked out once for all equal ones.
    """
    known, context = _distinct(two * len(table) + one)
    query, groups = _query(table, *np.divmod(known, len(table))), table[borders[-1] : borders[-1] + len(borders) - 1]
    sizes = np.diff(borders)
    pairs, pair = _distinct(np.repeat(np.arange(len(sizes)), sizes)[leaves] * len(known) + context)
    group, context = np.divmod(pairs, len(known))
    own = query.take(context, axis=0)
    shared = np.einsum("ij,ij->i", own, groups.take(group, axis=0)).astype(np.float64) - _log_sums(query, groups)[context]
    cuts = np.searchsorted(group, np.arange(len(borders)))
    for k in np.flatnonzero((np.diff(cuts) > 0) & (sizes > 1)):
        shared[cuts[k] : cuts[k + 1]] -= _log_sums(own[cuts[k] : cuts[k + 1]], table[borders[k] : borders[k + 1]])
    found = shared[pair]
    several = np.flatnonzero((sizes > 1)[group][pair])
    found[several] += np.einsum("ij,ij->i", own.take(pair[several], axis=0), table.take(leaves[several], axis=0))
    return found / np.log(10)


SCORED = ("row bigint, doc_id bigint, n_tokens bigint, n_known bigint, model_score double, frequent double, "
          "other double, n_other bigint, rest array<bigint>")


def _score(vocabulary, known, table):
    """What each document's own tokens tell; ``rest`` has the tokens whose counts are not at hand."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in hash_words(batches, SPACED):
            tokens, first = _tokens(words)
            hashes, numbers, borders, _ = vocabulary.value
            distinct, place = _distinct(tokens)
            leaves, count = _lookup(hashes, numbers, distinct, borders[-1] - 1)[place], _lookup(*known.value, distinct, 0)
            logs, count = np.log10(count + 1)[place], count[place]
            doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
            total = lambda values: np.bincount(doc, values, minlength=len(first) - 1)
            common, at_hand = leaves != borders[-1] - 1, count > 0
            rest = np.flatnonzero(~at_hand)
            yield pa.record_batch({
                "row": words.rows["row"], "doc_id": words.rows["doc_id"], "n_tokens": pa.array(np.diff(first), pa.int64()),
                "n_known": pa.array(total(at_hand).astype(np.int64)),
                "model_score": pa.array(total(log_probabilities(table.value, borders, leaves, *_contexts(leaves, first)))),
                "frequent": pa.array(total(logs * common)), "other": pa.array(total(logs * ~common)),
                "n_other": pa.array(total(~common).astype(np.int64)),
                "rest": pa.ListArray.from_arrays(np.searchsorted(rest, first).astype(np.int32), pa.array(tokens[rest].view(np.int64)))})
    return run


def _most_frequent(counts: DataFrame, most: int, always: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts of the most frequent words in the order of the hashes.

    They are ``most`` at the limit, but all that were found ``always`` times or more.
    """
    level = F.floor(F.log2("n") * 16)
    least, room = None, most
    for row in counts.groupBy(level.alias("level")).agg(F.count("*").alias("words")).orderBy(F.desc("level")).collect():
        if row["words"] > room:
            break
        least, room = row["level"], room - row["words"]
    chosen = F.col("n") >= always
    found = counts.where(chosen if least is None else chosen | (level >= least)).toPandas()
    words, n = found["word"].to_numpy(np.int64).view(np.uint64), found["n"].to_numpy(np.int64)
    order = np.argsort(words)
    return words[order], n[order]


def score_documents(spark: SparkSession, docs: DataFrame, training: Column | None = None) -> DataFrame:
    """Log10 probabilities of whole texts, learned from the rows that ``training`` selects (all by default).

    ``docs`` has ``doc_id`` and ``text``. Tokens are the words between white
    space, lower-cased in A-Z, and one end for each text, so a null or empty
    text has a single token. Word counts cover all training rows, and the neural
    model trains on all of them.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens found in the training
    rows), ``train_tokens``, ``base_score`` (by word frequencies with one added
    to each count) and ``score`` (the neural model's).
    """
    ship_package(spark)
    learned = documents_only(docs if training is None else docs.where(training), "doc_id", "text")
    counts = stored(learned.select("text").mapInArrow(_count_words, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")), "words")
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("words")).first()
    rare = max(RARE, int(np.sqrt(totals["tokens"]) / RARE_ROOT))
    words, n = _most_frequent(counts, SHARED_WORDS, rare)
    top = np.flatnonzero((n >= rare) & (words != END_HASH))
    top = top[np.argsort(-n[top], kind="stable")]
    hashes, numbers = np.append(words[top], np.uint64(END_HASH)), np.append(np.arange(1, len(top) + 1), END)
    order, borders = np.argsort(hashes), group_borders(len(top))
    ends = int(_lookup(words, n, np.array([END_HASH], np.uint64), 0)[0])
    top_tokens = int(n[top].sum()) + ends
    first, logs = first_table(np.concatenate([[ends], n[top], [totals["tokens"] - top_tokens]]), borders)
    share = spark.sparkContext.broadcast
    vocabulary = share((hashes[order], numbers[order], borders, logs))
    known = share((words, n))
    table = share(train_bilinear(spark, learned, vocabulary, first, totals["tokens"]))

    numbered = documents_only(docs, "doc_id", "text").withColumn("row", F.monotonically_increasing_id())
    scored = stored(numbered.mapInArrow(_score(vocabulary, known, table), SCORED), "scores")
    rest = (scored.select("row", F.explode("rest").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
            .join(counts, "word").groupBy("row")
            .agg(F.sum("times").alias("more_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more")))
    # Rare words, their tokens, and one more for all unknown words.
    top_words = len(top) + (totals["tokens"] > 0)
    every = float(np.log10(totals["tokens"] + totals["words"] + 1))
    others = float(np.log10(totals["tokens"] - top_tokens + totals["words"] - top_words + 1))
    other = F.col("other") + F.coalesce("more", F.lit(0.0))
    return scored.join(rest, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(totals["tokens"]).cast("bigint").alias("train_tokens"),
        (F.col("frequent") + other - F.col("n_tokens") * every).alias("base_score"),
        (F.col("model_score") + other - F.col("n_other") * others).alias("score"))
