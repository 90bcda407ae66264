"""How likely each document's text is under a language model of the corpus.

Texts are read as lower-case words.  A causal self-attention model over
subword ids is trained on all learning documents: they are brought into parts
large enough to train on, every part trains on its own windows and the weights
are averaged, twice.  Word counts come from the same documents.
A word's probability mixes the model's, read in context, with the word's
share of the corpus:

    p(word) = 0.75 * model(word | context) + 0.10 * c / frequent   (frequent words and the end of a text)
                                           + 0.15 * c / others     (all other known words)

Counts of frequent words (at most ``FREQUENT``) are sent to all tasks; the
others meet their counts in a shuffle by 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightstats.llm import attention_model as am
from flightstats.llm.bpe import BEYOND_LATIN, BytePairTokenizer, tokenizer
from flightstats.llm.text import held_out, load_documents, tokenizer_file
from flightstats.operators.persist import materialize

FREQUENT = 30_000
ROUNDS = 2
BATCH = 256  # windows a step
LEAST_STEPS = 750  # by each part in each round, reached by repeating the windows of small corpora
MODEL, COMMON, OTHER = 0.75, 0.10, 0.15


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").lower().split()


def _table(names: str, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns), names.split())


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n`` over all texts; counted within tasks first."""
    def added_up(found: list[pa.Table]) -> pa.Table:
        return pa.concat_tables(found).group_by("word").aggregate([("n", "sum")]).rename_columns(["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[pa.Table] = []
        for batch in batches:
            for part in _parts(batch):
                words, n = pc.value_counts(_words(part["text"])[1]).flatten()
                found.append(pa.table({"word": words.cast(pa.binary()), "n": n}))
                if sum(map(len, found)) > 400_000:
                    found = [added_up(found)]
                    if len(found[0]) > 200_000:
                        yield from found.pop().to_batches()
        if found:
            yield from added_up(found).to_batches()

    return docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _parts(batch: pa.RecordBatch, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in parts of at most so many bytes of text, or one row."""
    ends, at = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64), 0
    while at < len(ends):
        to = max(at + 1, int(np.searchsorted(ends, most + (ends[at - 1] if at else 0), "right")))
        yield batch.slice(at, to - at)
        at = to


def _words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """``words_of`` all texts, one after the other, and the text each word belongs to."""
    found = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    owner = np.repeat(np.arange(len(texts)), found.value_lengths().to_numpy(zero_copy_only=False))
    words = found.flatten()
    real = pc.greater(pc.binary_length(words), 0)
    return owner[real.to_numpy(zero_copy_only=False)], words.filter(real)


def split_words(texts: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray]:
    """``words_of`` all texts: the text each word belongs to, the different words, and which of them each one is."""
    owner, words = _words(texts)
    words = words.dictionary_encode()
    return owner, words.dictionary.to_numpy(zero_copy_only=False).tolist(), words.indices.to_numpy(zero_copy_only=False)


def _spell(tokens: BytePairTokenizer, words: list[str]) -> tuple[list[bytes], np.ndarray]:
    """Subword ids of some words, one after the other, and how many ids each word has."""
    text = " ".join(["", *words])
    pieces = [] if any(t in text for t in tokens.special) else tokens.pieces(text)
    ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
    letters = np.frombuffer(text.encode("utf-32-le"), "<u4")
    first = np.flatnonzero(letters[np.append(0, ends[:-1])] == ord(" ")) if pieces else ends
    if len(first) < len(words):  # a special token, or a space that other white space has drawn into its piece
        pieces, first = [], np.arange(len(words))
    codes = [tokens.recent[p] for p in pieces] or [tokens.encode(f" {w}") for w in words]
    sizes = np.fromiter(map(len, codes), np.int64, len(codes)) // 4
    return codes, np.add.reduceat(sizes, first) if words else sizes


def _subwords(tokens: BytePairTokenizer, different: list[str], which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Subword ids of a sequence of words, each spelled once, and how many ids each word has."""
    if BEYOND_LATIN.search("".join(different)):
        # Words beyond ASCII apart: one of them needs the slower split of the tokenizer library.
        beyond = np.fromiter((not w.isascii() for w in different), bool, len(different))
        codes, sizes = _spell(tokens, [w for w in different if w.isascii()])
        more, more_sizes = _spell(tokens, [w for w in different if not w.isascii()])
        codes, sizes = codes + more, np.append(sizes, more_sizes)
        which = np.argsort(np.argsort(beyond, kind="stable"))[which]
    else:
        codes, sizes = _spell(tokens, different)
    spelled = np.frombuffer(b"".join(codes), "<u4")
    each, ends = sizes[which], np.cumsum(sizes)[which]
    return spelled[np.repeat(ends - np.cumsum(each), each) + np.arange(each.sum())], each


def _by_text(owner: np.ndarray, ids: np.ndarray, each: np.ndarray, texts: int) -> list[np.ndarray]:
    return np.split(ids, np.cumsum(np.bincount(owner, each, texts)).astype(np.int64)[:-1])


def occurrences(batches: Iterator[list[np.ndarray]], of_batch: Callable, size: int) -> np.ndarray:
    """How often each number below ``size`` occurs in ``of_batch`` of all batches, of which one at a time is in memory."""
    n = np.zeros(size, np.int64)
    for texts in batches:
        n += np.bincount(of_batch(texts), minlength=size)
    return n


def train_model(docs: DataFrame, file: str) -> am.Scorer:
    """Train on all the texts given; every partition takes part with its own windows."""
    ids = len(tokenizer(file).strings)
    kind = "<u2" if ids <= 1 << 16 else "<u4"

    def encode(batches):
        for batch in batches:
            for part in _parts(batch):
                owner, different, which = split_words(part["text"])
                ids, each = _subwords(tokenizer(file, library_merge=True), different, which)
                coded = [t.tobytes() for t in _by_text(owner, ids.astype(kind), each, part.num_rows)]
                yield _table("ids", pa.array(coded, pa.binary()))

    # Large enough parts to train on; an id stands for about three bytes of text.
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, int(size / (3 * am.SCORED * ROUNDS * LEAST_STEPS * BATCH)))
    coded = docs.select("text").mapInArrow(encode, "ids binary").repartition(parts).persist(StorageLevel.DISK_ONLY)

    def totals(of_batch, size):
        """Numbers that occur in what ``of_batch`` makes of the coded texts, and how often."""
        def partial(batches):
            n = occurrences(([np.frombuffer(v.as_py(), kind) for v in batch["ids"]] for batch in batches), of_batch, size)
            yield _table("key n", pa.array(np.flatnonzero(n), pa.int64()), pa.array(n[n > 0], pa.int64()))

        rows = coded.mapInArrow(partial, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toPandas()
        return rows["key"].to_numpy(np.int64), rows["n"].to_numpy(np.int64)

    keys, n = totals(lambda texts: np.concatenate([np.zeros(0, kind), *texts]), ids)
    counts = np.zeros(ids)
    counts[keys] = n
    vocabulary = am.Vocabulary.of_counts(counts)
    size = vocabulary.size

    keys, n = totals(lambda texts: am.neighbours([vocabulary.place[t] for t in texts], size), size * size)
    follows = np.zeros(size * size, np.float32)
    follows[keys] = n
    follows = follows.reshape(size, size)
    weights = am.new_weights(size, follows.sum(axis=0))
    shapes = {name: value.shape for name, value in weights.items()}
    context = coded.sparkSession.sparkContext
    # Two bytes a place: a task holds all windows of its part.
    shared = context.broadcast((vocabulary.place.astype(np.min_scalar_type(size)), (follows, follows.sum(axis=1))))

    for turn in range(ROUNDS):
        start = context.broadcast(weights)

        def improve(batches):
            place, corpus = shared.value
            own = sorted(v.as_py() for batch in batches for v in batch["ids"])  # the same order in every round
            if own:
                own = [place[np.frombuffer(v, kind)] for v in own]
                places = am.windows(own)[0]
                own.clear()
                places = places[turn::ROUNDS] if len(places) >= ROUNDS else places
                steps = max(LEAST_STEPS, -(-len(places) // BATCH))
                better = am.train(start.value, places, corpus, steps, 0.02 / (1 + turn), seed=turn, batch=BATCH)
                flat = np.concatenate([v.ravel() for v in better.values()]).astype(float)
                yield _table("at value weight", pa.array(np.arange(len(flat))), pa.array(flat * len(places)),
                             pa.array(np.full(len(flat), float(len(places)))))

        mean = coded.mapInArrow(improve, "at long, value double, weight double").groupBy("at").agg(
            (F.sum("value") / F.sum("weight")).alias("value")).toPandas().sort_values("at")["value"].to_numpy(np.float32)
        if len(mean):
            cuts = np.cumsum([int(np.prod(s)) for s in shapes.values()])[:-1]
            weights = {name: part.reshape(shapes[name]) for name, part in zip(shapes, np.split(mean, cuts))}
    coded.unpersist()
    return am.Scorer(weights, vocabulary, follows)


def text_likelihood(docs: DataFrame, learn: Column, tokenizer_path: str | None = None) -> DataFrame:
    """Score whole texts by a model learnt from the rows for which ``learn`` holds.

    Returns per row ``doc_id, held_out, n_tokens`` (words and one end),
    ``n_known`` (those seen in learning), ``train_tokens``, ``base_score`` (log10
    probability by smoothed word counts alone) and ``score`` (by the model).
    Null and empty texts consist of their end.  Repeated rows are all scored
    and counted; rows without an id are scored but not learnt from.
    """
    file = tokenizer_file(tokenizer_path)
    docs = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    learning = docs.where("learn")
    model = train_model(learning.where("doc_id is not null"), file)
    counts = {bytes(r.word).decode("utf-8", "replace"): r.n for r in count_words(learning).orderBy(F.desc("n"), "word").limit(FREQUENT).collect()}
    ends = learning.count()
    shared = docs.sparkSession.sparkContext.broadcast((model, counts))
    in_common = float(max(1, sum(counts.values()) + ends))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, counts = shared.value
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in _parts(batch):
                n = part.num_rows
                owner, different, which = split_words(part["text"])
                ids, sizes = _subwords(tokenizer(file, library_merge=True), different, which)
                texts = _by_text(owner, ids, sizes, n)
                logs, ends_at = model.log_chances(texts), np.cumsum([len(t) + 1 for t in texts]) - 1
                each = np.add.reduceat(np.delete(logs, ends_at), np.cumsum(sizes) - sizes) if len(which) else np.zeros(0)
                seen = np.fromiter((counts.get(w, 0) for w in different), np.int64, len(different))
                hashes = np.fromiter((0 if c else xxhash.xxh64_intdigest(w) for w, c in zip(different, seen.tolist())), np.uint64, len(different))
                known = seen[which]
                usual, others = np.flatnonzero(known), np.flatnonzero(known == 0)
                mixed = np.bincount(owner[usual], np.log10(MODEL * 10.0 ** each[usual] + COMMON * known[usual] / in_common), n)
                mixed = mixed + np.log10(MODEL * 10.0 ** logs[ends_at] + COMMON * ends / in_common)
                lists = pa.array(np.append(0, np.cumsum(np.bincount(owner[others], minlength=n))), pa.int32())
                yield _table("row n_tokens usual base mixed words logs doc_id learn",
                             pa.array(np.arange(row, row + n)), pa.array(np.bincount(owner, minlength=n) + 1),
                             pa.array(np.bincount(owner[usual], minlength=n)), pa.array(np.bincount(owner, np.log10(known + 1.0), n), pa.float64()),
                             pa.array(mixed), pa.ListArray.from_arrays(lists, pa.array(hashes[which[others]].view(np.int64))),
                             pa.ListArray.from_arrays(lists, pa.array(each[others].astype(np.float32))), part["doc_id"], part["learn"])
                row += n

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = materialize(docs.mapInArrow(
        score, "row long, n_tokens long, usual long, base double, mixed double, words array<long>, logs array<float>, "
               f"doc_id {kind}, learn boolean"), reliable=True)
    total = scored.where("learn").agg(F.sum("n_tokens")).first()[0] or 0
    in_others = max(1.0, total - ends - sum(counts.values()))
    seen = F.sum(F.col("learn").cast("long")).over(Window.partitionBy("word"))
    rare = scored.select("row", "learn", F.explode(F.arrays_zip("words", "logs")).alias("w")).select(
        "row", "learn", F.col("w.words").alias("word"), F.col("w.logs").cast("double").alias("log")).withColumn("c", seen)
    model_part = F.lit(MODEL) * F.pow(F.lit(10.0), "log")
    sums = materialize(rare.groupBy("row").agg(
        F.sum(F.log10(F.col("c") + 1)).alias("rare_base"), F.count_if(F.col("c") > 0).alias("rare_known"),
        F.sum(F.when(F.col("c") > 0, F.log10(model_part + F.lit(OTHER / in_others) * F.col("c")))
              .otherwise(F.col("log") + float(np.log10(MODEL)))).alias("rare_mixed"),
        F.sum(F.when(F.col("learn"), 1 / F.col("c"))).alias("kinds")), reliable=True)
    # Every learnt occurrence of a word seen c times adds 1 / c: together the number of different words.
    kinds = round(sums.agg(F.sum("kinds")).first()[0] or 0) + len(counts) + (ends > 0)
    return scored.drop("words", "logs").join(sums, "row", "left").select(
        "doc_id", (~F.col("learn")).alias("held_out"), "n_tokens",
        (F.col("usual") + F.coalesce("rare_known", F.lit(0)) + int(ends > 0)).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0)) + float(np.log10(ends + 1))
         - F.col("n_tokens") * float(np.log10(total + kinds + 1))).alias("base_score"),
        (F.col("mixed") + F.coalesce("rare_mixed", F.lit(0.0))).alias("score"))


def score_documents(spark: SparkSession, source: str) -> DataFrame:
    """Every document, by a model that has not seen a held-out seventh (crc32 of the id)."""
    return text_likelihood(load_documents(spark, source), ~held_out("doc_id", 7, 2))
