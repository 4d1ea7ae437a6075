"""Log-probabilities of texts by online logistic context mixing.

A text is read word by word. Each word is a path of yes-or-no steps in a prefix code. Several predictors guess
each step from hashed contexts: none, the word before, the two words before. A mixer adds their guesses up in the
logistic domain with weights that a gate picks by how well the contexts are known; and a last table refines the
mix by what came of such guesses so far. All learn online: they guess a step before they see it.

The `SYMBOLS` most frequent words have codes of their own; the others share one. Which of them it is has a price
that doesn't depend on its neighbours, so each distinct word is priced once, whoever uses it. A word that occurred c
times among N has the probability (c - D) / N, and the mass that the discount D takes from all words goes to
spellings, which are mixed in the same way, bit by bit, from the last one to six letters.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantwatch.llm.batches import in_small_batches, slices, text as text_of
from plantwatch.llm.shared import computed

ORDERS = (1, 2, 3, 4, 6)
SLOT_BITS = 22
#: Pieces in which the table of counts is added up.
PARTS = 64
#: Words that one task learns the spelling of; each task has a table of its own at first.
TASK_WORDS = 1_000_000
#: Letters or words that are guessed at once.
STEP = 1 << 14
#: Words with at least this share of all tokens are looked up where the texts are; there are at most 1 / share.
FREQUENT = 1 / 2_000_000
GATES, LEVELS = 36, 33
#: Words with codes of their own.
SYMBOLS = 1 << 16
#: Words of running text that one task learns from, at least.
TASK_TOKENS = 10_000_000
#: The end of a text, as a word. Words never hold white space.
END = "\n"
BLANKS = bytes(b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256))


def prefix_code(weights: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A code with short paths for heavy symbols: of each symbol the length, the nodes passed, the bits."""
    n = len(weights)
    above, side = np.zeros(2 * n, np.int64), np.zeros(2 * n, np.int8)
    heap = [(w, i) for i, w in enumerate(weights)]
    heapq.heapify(heap)
    for node in range(n, 2 * n - 1):
        (w0, zero), (w1, one) = heapq.heappop(heap), heapq.heappop(heap)
        above[[zero, one]], side[one] = node, 1
        heapq.heappush(heap, (w0 + w1, node))
    at, lengths, nodes, bits = np.arange(n), np.zeros(n, np.int64), [], []
    while (inside := at < 2 * n - 2).any():
        lengths += inside
        bits.append(side[at])
        at = np.where(inside, above[at], at)
        nodes.append(at - n)
    table = np.zeros((2, n, len(nodes)), np.int32)
    if nodes:
        table[:] = np.stack(nodes, 1), np.stack(bits, 1)
    return lengths, table[0], table[1]


BYTE_CODE = prefix_code([40 if 97 <= b <= 122 or b == 32 else 6 if b >= 128 else 1 for b in range(256)])
NODE_SLOTS = np.random.default_rng(8).integers(0, 1 << SLOT_BITS, SYMBOLS + 2)


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The words of all texts, and for each the number of its text."""
    _, offsets, data = texts.buffers()
    plain = pa.py_buffer(data.to_pybytes().translate(BLANKS) if data else b"")
    parts = pc.split_pattern(pa.Array.from_buffers(texts.type, len(texts), [None, offsets, plain], offset=texts.offset), " ")
    words = parts.flatten()
    some = pc.greater(pc.binary_length(words), 0)
    return pc.list_parent_indices(parts).filter(some).to_numpy(), words.filter(some)


def letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The letters of all words with a blank behind each word, the (up to seven) letters before each, and where words start."""
    joined = pc.binary_join_element_wise(words.cast(pa.string()), "", " ")
    lengths = pc.binary_length(joined).to_numpy()
    starts = np.cumsum(lengths) - lengths
    spelled = np.frombuffer("".join(joined.to_pylist()).encode(), np.uint8)
    place = np.arange(len(spelled)) - np.repeat(starts, lengths)
    before = np.zeros(len(spelled), np.uint64)
    for j in range(1, max(ORDERS) + 1):
        before[j:] |= np.where(place[j:] >= j, spelled[:-j], 0).astype(np.uint64) << np.uint64(8 * (j - 1))
    return spelled, before, starts


class Mixer:
    """Guesses the steps of coded symbols from hashed contexts, and learns from them."""

    def __init__(self, code: tuple[np.ndarray, np.ndarray, np.ndarray], orders: int) -> None:
        self.code = code
        self.counts = np.zeros((1 << SLOT_BITS, 2), np.float32)
        self.weights = np.full((GATES, orders), 1.2 / orders)
        self.pace = np.full((GATES, orders), 1.0)
        self.outcomes = np.zeros((GATES * LEVELS, 2))

    def guess(self, symbols: np.ndarray, contexts: list[np.ndarray]) -> tuple:
        lengths, nodes, steps = self.code
        size = lengths[symbols]
        of = np.repeat(np.arange(len(symbols)), size)
        nth = np.arange(len(of)) - np.repeat(np.cumsum(size) - size, size)
        symbol = symbols[of]
        node, bits = NODE_SLOTS[nodes[symbol, nth]], steps[symbol, nth]
        slots, guesses = [], []
        seen, often = np.zeros(len(of), np.int8), np.zeros(len(of), np.int8)
        pairs = self.counts.view(np.int64).ravel()
        for order, context in enumerate(contexts, 1):
            context = context * np.uint64(0x9E3779B97F4A7C15) + np.uint64(order)
            context = (context ^ (context >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            slot = (context >> np.uint64(64 - SLOT_BITS)).astype(np.int64)[of] ^ node
            n = pairs[slot].view(np.float32)
            zeros, ones = n[::2], n[1::2]
            guesses.append(np.log((ones + np.float32(0.2)) / (zeros + np.float32(0.2))))
            total = zeros + ones
            seen += total >= 2
            often += total >= 40
            slots.append(slot)
        gate = seen.astype(np.int64) * 6 + often
        mixed = np.clip(sum(g * w[gate] for g, w in zip(guesses, self.weights.T.astype(np.float32), strict=True)), -12, 12)
        level = gate * LEVELS + np.rint(np.clip(mixed * 2, -16, 16)).astype(np.int64) + 16
        return of, bits, slots, guesses, gate, 1 / (1 + np.exp(-mixed)), level

    def learn(self, symbols: np.ndarray, contexts: list[np.ndarray]) -> None:
        for at in range(0, len(symbols), STEP):
            part = slice(at, at + STEP)
            _, bits, slots, guesses, gate, chance, level = self.guess(symbols[part], [c[part] for c in contexts])
            error, one = bits - chance, np.float32(1)
            size = np.maximum(np.bincount(gate, minlength=GATES), 50)
            for k in range(len(contexts)):
                slope = np.bincount(gate, error * guesses[k], GATES) / size
                self.pace[:, k] += (10 * slope) ** 2
                self.weights[:, k] += 0.3 * slope / np.sqrt(self.pace[:, k])
                np.add.at(self.counts.reshape(-1), slots[k] * 2 + bits, one)
            np.add.at(self.outcomes.reshape(-1), level * 2 + bits, 1.0)

    def costs(self, symbols: np.ndarray, contexts: list[np.ndarray]) -> np.ndarray:
        """The log10 probability of each symbol in its contexts."""
        found = np.empty(len(symbols))
        middle = 1 / (1 + np.exp(-(np.arange(LEVELS) - 16) / 2))
        ones, total = self.outcomes[:, 1], self.outcomes.sum(1)
        refined = (ones + 20 * np.tile(middle, GATES)) / (total + 20)
        for at in range(0, len(symbols), STEP):
            part = slice(at, at + STEP)
            of, bits, _, _, _, chance, level = self.guess(symbols[part], [c[part] for c in contexts])
            chance = (chance + refined[level]) / 2
            found[part] = np.bincount(of, np.log10(np.where(bits == 1, chance, 1 - chance)), len(symbols[part]))
        return found


def spelling(words: pa.Array) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """The letters of all words, their contexts, and where words start."""
    spelled, before, starts = letters(words)
    return spelled, [before & np.uint64((1 << 8 * order) - 1) for order in ORDERS], starts


def spelling_costs(speller: Mixer, words: pa.Array) -> np.ndarray:
    """The log10 probability of each word's spelling."""
    spelled, contexts, starts = spelling(words)
    return np.add.reduceat(speller.costs(spelled, contexts), starts) if len(starts) else np.zeros(0)


def running(of: np.ndarray, symbols: np.ndarray, n_texts: int, end: int) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """The symbols of all texts in order with the end of each, their contexts, and for each the number of its text."""
    told = np.full(len(symbols) + n_texts, end, np.int64)
    told[np.arange(len(symbols)) + of] = symbols
    text = np.repeat(np.arange(n_texts), np.bincount(of, minlength=n_texts) + 1)
    last = np.concatenate(([end], told[:-1])).astype(np.uint64)
    # Nothing before a text's start tells about it.
    second = np.where(last == end, np.uint64(end), np.concatenate(([end], last[:-1])).astype(np.uint64))
    return told, [np.zeros(len(told), np.uint64), last, last << np.uint64(20) | second], text


def learned(rows: DataFrame, code: tuple, orders: int, read: Callable[[pa.RecordBatch], tuple]) -> Mixer:
    """A mixer that has learned from the symbols and contexts that `read` finds in the rows. Tasks learn apart; their
    counts are added up and their weights averaged. Only tables of a fixed size reach the driver."""
    shared = rows.sparkSession.sparkContext.broadcast(code)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer, n = Mixer(shared.value, orders), 0
        for whole in batches:
            for batch in slices(whole, 4 << 20):
                symbols, contexts = read(batch)[:2]
                mixer.learn(symbols, contexts)
                n += len(symbols)
        if n:
            extra = np.concatenate(([n], mixer.weights.ravel() * n, mixer.outcomes.ravel()))
            for part, data in enumerate([*np.split(mixer.counts.ravel(), PARTS), extra]):
                yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([data.astype("<f8" if part == PARTS else "<f4").tobytes()])], ["part", "data"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                values = np.frombuffer(data, "<f8" if part == PARTS else "<f4")
                sums[part] = sums[part] + values if part in sums else values
        for part, values in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([values.tobytes()])], ["part", "data"])

    schema = "part int, data binary"
    mixer = Mixer(code, orders)
    for part, data in in_small_batches(rows).mapInArrow(learn, schema).repartition(PARTS, "part").mapInArrow(add, schema).collect():
        if part < PARTS:
            mixer.counts.reshape(PARTS, -1)[part] = np.frombuffer(data, "<f4")
        else:
            extra = np.frombuffer(data, "<f8")
            mixer.weights = (extra[1 : 1 + mixer.weights.size] / extra[0]).reshape(mixer.weights.shape)
            mixer.outcomes = extra[1 + mixer.weights.size :].reshape(mixer.outcomes.shape)
    return mixer


def count_words(docs: DataFrame) -> DataFrame:
    """A row (word, n, c) for each distinct word of columns text and learn: occurrences in all texts and in those to learn from."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                text, words = split_words(batch.column(0))
                learn = batch.column(1).to_numpy(zero_copy_only=False)
                coded = words.dictionary_encode()
                codes, size = coded.indices.to_numpy(), len(coded.dictionary)
                columns = [pa.concat_arrays([coded.dictionary, pa.array([END])])]
                for of_text, codes_of in ((np.ones(len(learn), bool), codes), (learn, codes[learn[text]])):
                    columns.append(pa.array(np.append(np.bincount(codes_of, minlength=size), of_text.sum()), pa.int64()))
                yield pa.RecordBatch.from_arrays(columns, ["word", "n", "c"])

    found = docs.select("text", "learn").mapInArrow(count, "word string, n long, c long")
    return found.groupBy("word").agg(F.sum("n").alias("n"), F.sum("c").alias("c"))


def score_texts(docs: DataFrame, learn: Column, id: str = "doc_id", text: str = "text") -> DataFrame:
    """A row for each document: id, n_tokens, n_known (tokens that the texts to learn from have), train_tokens,
    base_score (log10 probability by smoothed word counts alone), score (by the model), bits_per_byte.

    `learn` says which rows the model learns from. A null text is empty; an empty one has just its end.
    Repeated rows get a result each. Without rows to learn from every bit is as likely as not.
    """
    given = docs.select(F.col(id).alias("id"), text_of(text).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    counted = computed(count_words(given))
    total, train, distinct, once, twice = (x or 0 for x in counted.agg(
        F.sum("n"), F.sum("c"), F.count_if(F.col("c") > 0), F.count_if(F.col("c") == 1), F.count_if(F.col("c") == 2)).first())
    discount = min(0.95, max(0.05, once / max(1, once + 2 * twice)))
    spark = docs.sparkSession
    to_spell = counted.where("c > 0").select("word").coalesce(max(1, -(-distinct // TASK_WORDS)))
    speller = spark.sparkContext.broadcast(learned(to_spell, BYTE_CODE, len(ORDERS), lambda batch: spelling(batch.column(0))))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, 4 << 20):
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(spelling_costs(speller.value, batch.column(0)), pa.float64())], ["word", "n", "c", "spelling"])

    # Sums of logarithms: an unlikely long word's probability would be 0.
    new = F.col("spelling") + float(np.log10(discount * distinct / train) if train else 0.0)
    old = F.log10((F.col("c") - discount) / max(1, train))
    high, low = F.greatest(old, new), F.least(old, new)
    both = high + F.log10(1 + F.pow(F.lit(10.0), low - high))
    vocabulary = computed(counted.mapInArrow(spell, "word string, n long, c long, spelling double").select(
        "word", "n", "c", (F.col("c") > 0).cast("long").alias("known"),
        F.log10((F.col("c") + 0.5) / (train + 0.5 * (distinct + 1))).alias("base"),
        F.when(F.col("c") > 0, both).otherwise(new).alias("cost")))
    frequent = (F.col("n") >= max(2.0, FREQUENT * total)) | (F.col("word") == END)
    # The end of a text is the first symbol, the words without a code of their own are the last. Words that were seen
    # once are among these, so that they tell how often new words come.
    coded = vocabulary.where(frequent & (F.col("c") > 1) & (F.col("word") != END)).orderBy(F.desc("c"), "word").limit(SYMBOLS - 1).select("word", "c", "cost").toArrow().combine_chunks()
    symbols = pa.array([END, *coded.column("word").to_pylist()], pa.string())
    ends = vocabulary.where(F.col("word") == END).select("c", "cost").first() or (0, 0.0)
    sizes = [ends[0], *coded.column("c").to_pylist()]
    other = float(np.log10(max(1e-9, 1 - 10 ** ends[1] - (10 ** coded.column("cost").to_numpy()).sum())))
    vocabulary_of_texts = spark.sparkContext.broadcast(symbols)

    def read(batch: pa.RecordBatch) -> tuple:
        of, words = split_words(batch.column(0))
        known = vocabulary_of_texts.value
        return running(of, pc.fill_null(pc.index_in(words, value_set=known), len(known)).to_numpy(), batch.num_rows, 0)

    to_read = given.where("learn").select("text").coalesce(max(1, train // TASK_TOKENS))
    mixer = spark.sparkContext.broadcast(learned(to_read, prefix_code([n + 1 for n in [*sizes, train - sum(sizes)]]), 3, read))

    top = vocabulary.where(frequent).select("word", "known", "base", "cost").toArrow().combine_chunks()
    symbol_of = pc.fill_null(pc.index_in(top.column("word"), value_set=symbols), len(symbols)).to_numpy()
    costs = np.where(symbol_of < len(symbols), 0.0, top.column("cost").to_numpy() - other)
    top_words = top.column("word").combine_chunks() if top.num_rows else top.column("word")
    shared = spark.sparkContext.broadcast([top_words, top.column("known").to_numpy(), top.column("base").to_numpy(), costs, np.append(symbol_of, len(symbols))])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_words = shared.value[0]
        values = np.stack([np.append(c, 0.0) for c in shared.value[1:4]])
        end = values[:, known_words.index(END).as_py()]
        for whole in batches:
            for batch in slices(whole):
                ids, marks, texts = batch.columns
                of, words = split_words(texts)
                coded = words.dictionary_encode()
                place = pc.fill_null(pc.index_in(coded.dictionary, value_set=known_words), len(known_words)).to_numpy()
                codes = coded.indices.to_numpy()
                at = place[codes]
                sums = [np.bincount(of, v[at], len(ids)) + e for v, e in zip(values, end, strict=True)]
                told, contexts, text_of_symbol = running(of, shared.value[4][at], len(ids), 0)
                sums[2] += np.bincount(text_of_symbol, mixer.value.costs(told, contexts), len(ids))
                rare = at == len(known_words)
                pairs, times = np.unique(of[rare].astype(np.int64) * len(place) + codes[rare], return_counts=True)
                doc, code = np.divmod(pairs, max(1, len(place)))
                # A text's own sums have a key that no word has, so that they spread like words.
                own = pa.array([f"{END}{m}" for m in marks.to_pylist()])
                every = np.concatenate((np.arange(len(ids)), doc))
                columns = [ids.take(pa.array(every)), marks.take(pa.array(every)), pa.concat_arrays([own, coded.dictionary.take(pa.array(code))])]
                columns.append(pa.array(np.concatenate((np.zeros(len(ids), np.int64), times)), pa.int64()))
                columns.append(pa.array(np.concatenate((np.bincount(of, minlength=len(ids)) + 1, np.zeros(len(doc), np.int64))), pa.int64()))
                columns += [pa.array(np.concatenate((s, np.zeros(len(doc)))), pa.float64()) for s in sums]
                columns.append(pa.array(np.concatenate((pc.binary_length(texts).to_numpy() + 1, np.zeros(len(doc), np.int64))), pa.int64()))
                yield pa.RecordBatch.from_arrays(columns, names)

    kind = given.schema["id"].dataType.simpleString()
    schema = f"id {kind}, mark long, word string, times long, tokens long, s_known double, s_base double, s_cost double, bytes long"
    names = [x.split()[0] for x in schema.split(", ")]
    found = given.select("id", F.xxhash64("text").alias("mark"), "text").mapInArrow(look_up, schema)
    rest = vocabulary.where(~frequent).select("word", "known", "base", (F.col("cost") - other).alias("cost"))

    def whole_sum(own: str, each: str) -> Column:
        return F.sum(F.col(own) + F.coalesce(F.col("times") * F.col(each), F.lit(0)))

    summed = found.join(rest, "word", "left").groupBy("id", "mark").agg(
        F.count_if(F.col("tokens") > 0).alias("copies"), F.sum("tokens").alias("tokens"), F.sum("bytes").alias("bytes"),
        whole_sum("s_known", "known").alias("known"), whole_sum("s_base", "base").alias("base"), whole_sum("s_cost", "cost").alias("cost"))
    each = summed.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
    score = F.col("cost") / F.col("copies")
    return each.select(
        F.col("id").alias(id), (F.col("tokens") / F.col("copies")).cast("long").alias("n_tokens"),
        F.round(F.col("known") / F.col("copies")).cast("long").alias("n_known"), F.lit(train).cast("long").alias("train_tokens"),
        (F.col("base") / F.col("copies")).alias("base_score"), score.alias("score"),
        (-score * float(np.log2(10)) / (F.col("bytes") / F.col("copies"))).alias("bits_per_byte"))
