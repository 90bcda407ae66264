"""Best-fit packing: the rounds against one-by-one packing, whole sequences and odd rows."""

from __future__ import annotations

import random
import zlib
from array import array

from tokenizers import Tokenizer

from flightstats.llm import packing
from flightstats.llm.text import tokenizer_file


def one_by_one(lengths, capacity):
    """Number of sequences when every piece, longest first, goes to the smallest gap that holds it."""
    gaps = []
    for length in sorted(lengths, reverse=True):
        fits = [g for g in gaps if g >= length]
        gap = min(fits) if fits else capacity
        if fits:
            gaps.remove(gap)
        gaps.append(gap - length)
    return len(gaps)


def test_rounds_use_as_many_sequences_as_packing_one_by_one():
    chance = random.Random(1)
    for case in range(200):
        capacity = chance.choice([1, 7, 20, 64])
        lengths = [chance.randint(1, chance.choice([1, capacity, max(1, capacity // 3)])) for _ in range(chance.randint(0, 120))]
        sizes = {n: lengths.count(n) for n in set(lengths)}
        runs, opened = packing.best_fit(sizes, capacity)
        assert opened == one_by_one(lengths, capacity)
        ranks, filled = {}, {}
        for length, rank, count, sequence, offset in runs.tolist():
            ranks.setdefault(length, []).extend(range(rank, rank + count))
            for n in range(count):
                filled.setdefault(sequence + n, []).extend(range(offset, offset + length))
        assert {k: sorted(v) for k, v in ranks.items()} == {k: list(range(n)) for k, n in sizes.items()}
        assert all(sorted(f) == list(range(len(f))) and len(f) <= capacity for f in filled.values())


def test_words_are_encoded_as_the_library_encodes_whole_texts():
    path = tokenizer_file(None, "word_bpe_49k.json")
    library, own = Tokenizer.from_file(path), packing.WordTokenizer(path, remembered=40)
    # Made-up texts with odd white space, combining marks, special tokens and capital letters.
    texts = ["", " ", "It's HERE, isn't it?", "á ́b c d\x0be\x1cf\x85g", "x<|endoftext|>y <|startoftext|>",
             "ΑΣ Σ. İstanbul ǅ", "漢字 かな 12 345", "it ' s 's", "tab\tnew\r\nline\x0c.", "퟿ ẹ̇  x"]
    for text in texts + texts[::-1]:
        assert own.encode(text) == array("I", library.encode(text, add_special_tokens=False).ids).tobytes()


def test_pack_documents(spark):
    words = ["mill", "river", "a", "stone", "unbelievably"]
    chance = random.Random(2)
    texts = {n: " ".join(chance.choices(words, k=chance.randint(0, 90))) for n in range(400)} | {1000: None, 1001: ""}
    rows = [(n, t, "x") for n, t in texts.items()] + [(None, "river", "x"), (7, texts[7], "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(5)
    found = packing.pack_documents(docs, capacity=32).collect()
    library = Tokenizer.from_file(tokenizer_file(None, "word_bpe_49k.json"))
    expected = []
    for key, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        for n, at in enumerate(range(0, len(ids), 32)):
            some = ids[at:at + 32]
            expected.append((key, n, at, len(some), zlib.crc32(array("I", some).tobytes())))
    order = lambda r: (r[0] is None, r)
    assert sorted((tuple(r)[:5] for r in found), key=order) == sorted(expected, key=order)
    sequences = {}
    for r in found:
        sequences.setdefault(r.sequence_id, []).extend(range(r.offset, r.offset + r.length))
    assert all(sorted(s) == list(range(len(s))) and len(s) <= 32 for s in sequences.values())
    assert len(sequences) == one_by_one([r.length for r in found], 32)
    assert packing.pack_documents(docs.limit(0), capacity=32).count() == 0
