"""Lossless coding of token ids: context mixing and a range coder.

For each id three predictions share the coding range: the id that most often
follows the two ids before it (order 2), the one that most often follows the
last id (order 1), and the frequencies of all ids (order 0).  How much each
gets depends on how often it was right where both contexts were as reliable as
here.  All this is counted over the whole chunk and stored once, ahead of it.

The ids themselves are coded in blocks that start afresh and carry a checksum,
so one damaged block spoils no other.  The coder (range ANS) runs over all
blocks of a chunk side by side, one id of each block at a time.
"""

from __future__ import annotations

import zlib

import numpy as np

MAGIC = 0x4B424432  # "2DBK"
BLOCK = 1024  # ids
IDS = 1 << 16
NO_ID = np.int32(IDS)  # leaves the coder as it is
LEVELS = 16  # of how reliable a context is
SHARE_BITS, LEAST_BITS, MOST_BITS = 12, 12, 18  # of the range shared by the predictions, and of the frequencies
LOW = 1 << 31  # a coder's state is refilled below it, and stays below its square times two


class DamagedBlock(ValueError):
    """A block whose ids do not match its checksum."""


def _context(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """The last two ids as one number of 16 bits."""
    return one * np.uint16(40503) + two * np.uint16(30011)


def _followers(context: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """By context: the id that follows it most often, and above 16 bits how reliably (0: no such id)."""
    pairs = np.sort(context.ravel().astype(np.uint32) << 16 | ids.ravel())
    first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
    times, pairs = np.diff(np.append(first, len(pairs))), pairs[first].astype(np.int64)
    own = np.flatnonzero(np.append(True, pairs[1:] >> 16 != pairs[:-1] >> 16))
    best, tries = np.maximum.reduceat(times << 16 | pairs & 0xFFFF, own), np.add.reduceat(times, own)
    hits = best >> 16
    usual = np.bincount(ids.ravel(), minlength=IDS)[best & 0xFFFF] / ids.size
    saved = hits * np.log2(hits / tries / usual) + (tries - hits) * np.log2(np.maximum(1 - hits / tries, 1e-9))
    worth = saved > 30  # bits; an entry takes about three bytes
    table = np.zeros(IDS, np.uint32)
    table[(pairs[own] >> 16)[worth]] = ((1 + hits * (LEVELS - 1) // (tries + 1)) << 16 | best & 0xFFFF)[worth]
    return table


def _fill(counts: np.ndarray, room: int) -> np.ndarray:
    """Whole sizes in proportion to counts along the last axis, at least 1 for each count, that add up to ``room``."""
    some = counts > 0
    sizes = some + counts * (room - some.sum(axis=-1, keepdims=True)) // np.maximum(1, counts.sum(axis=-1, keepdims=True))
    most = sizes.argmax(axis=-1)[..., None]
    np.put_along_axis(sizes, most, np.take_along_axis(sizes, most, -1) + room - sizes.sum(axis=-1, keepdims=True), -1)
    return sizes


class _Model:
    """Predictions and the parts of the range that they get.

    ``share`` and ``share_start`` are by 3 * state + which prediction is right
    (0: order 2, 1: order 1, 2: neither); ``size`` and ``start`` by id, with a
    last entry that leaves the coder as it is.
    """

    def __init__(self, order1: np.ndarray, order2: np.ndarray, shares: np.ndarray, sizes: np.ndarray):
        self.order1, self.order2, self.bits = order1, order2, int(sizes.sum()).bit_length() - 1
        self.share, self.share_start = shares.ravel(), (np.cumsum(shares, axis=1) - shares).ravel()
        self.size, self.start = np.append(sizes, 1 << self.bits), np.append(np.cumsum(sizes) - sizes, 0)

    @classmethod
    def of(cls, ids: np.ndarray, one: np.ndarray, two: np.ndarray) -> tuple[_Model, np.ndarray, np.ndarray]:
        """The model of a chunk; for each id 3 * state + right prediction, and whether that is neither."""
        context = _context(one, two)
        order1, order2 = _followers(one, ids), _followers(context, ids)
        found1, found2 = order1[one], order2[context]
        wrong = found2.astype(np.uint16) != ids
        neither = wrong & (found1.astype(np.uint16) != ids)
        right = ((found2 >> 16) * (3 * LEVELS) + (found1 >> 16) * 3).astype(np.uint16)
        right += wrong
        right += neither
        shares = _fill(np.bincount(right.ravel(), minlength=3 * LEVELS ** 2).reshape(-1, 3), 1 << SHARE_BITS)
        counts = np.bincount(ids[neither], minlength=IDS)
        bits = min(MOST_BITS, max(LEAST_BITS, int((counts > 0).sum()).bit_length() + 3))
        return cls(order1, order2, shares, _fill(counts, 1 << bits)), right, neither

    def packed(self) -> bytes:
        parts = (self.order1, self.order2, self.share, self.size[:-1])
        return zlib.compress(b"".join(p.astype("<u4").tobytes() for p in parts), 1)

    @classmethod
    def unpacked(cls, data: bytes) -> _Model:
        values = np.frombuffer(zlib.decompress(data), "<u4")
        order1, order2, shares, sizes = np.split(values, [IDS, 2 * IDS, 2 * IDS + 3 * LEVELS ** 2])
        return cls(order1, order2, shares.reshape(-1, 3).astype(np.int64), sizes.astype(np.int64))


def encode_ids(ids: np.ndarray) -> bytes:
    """Code ids below 65,536 into blocks.

    Layout, all little-endian unsigned 32-bit: magic, number of ids, of blocks
    and of the model's bytes, CRC-32 of all up to the words; the model; by
    block its CRC-32, number of words and first state (two); then the words.
    """
    ids = np.asarray(ids)
    if len(ids) and not 0 <= ids.min() <= ids.max() < IDS:
        raise ValueError("ids must lie between 0 and 65,535")
    total, lanes = len(ids), -(-len(ids) // BLOCK)
    if not total:
        return np.array([MAGIC, 0, 0, 0, 0], "<u4").tobytes()
    steps = -(-total // lanes)
    blocks = np.zeros((lanes, steps), np.uint16)
    blocks.ravel()[:total] = ids
    crcs = [zlib.crc32(b) for b in blocks.astype("<u2")]
    ids = np.ascontiguousarray(blocks.T)
    before = np.concatenate([np.zeros((2, lanes), np.uint16), ids])
    model, right, neither = _Model.of(ids, before[1:-1], before[:-2])
    share, share_start, size, start = (v.astype(np.uint64) for v in (model.share, model.share_start, model.size, model.start))
    share_bits, bits, room = np.uint64(SHARE_BITS), np.uint64(model.bits), np.uint64(63 - SHARE_BITS - model.bits)
    state, filled = np.full(lanes, LOW, np.uint64), np.zeros(lanes, np.int64)
    words = np.zeros((steps, lanes), "<u4")
    for t in range(steps - 1, -1, -1):  # the decoder takes back last what was coded first
        part, own = right[t].astype(np.int64), np.where(neither[t], ids[t], NO_ID).astype(np.int64)
        width, own_width = share[part], size[own]
        full = np.flatnonzero(state >= width * own_width << room)
        words[filled[full], full] = state[full].astype(np.uint32)
        filled[full] += 1
        state[full] >>= np.uint64(32)
        whole = state // own_width
        state += (whole << bits) - whole * own_width + start[own]
        whole = state // width
        state += (whole << share_bits) - whole * width + share_start[part]
    words = words[:filled.max()][::-1].T
    words = words[np.arange(words.shape[1]) >= words.shape[1] - filled[:, None]]
    table = np.stack([np.array(crcs, np.uint64), filled.astype(np.uint64), state & np.uint64(0xFFFFFFFF), state >> np.uint64(32)], axis=1)
    packed = model.packed()
    head = np.array([MAGIC, total, lanes, len(packed)], "<u4").tobytes()
    table = table.astype("<u4").tobytes()
    crc = zlib.crc32(table, zlib.crc32(packed, zlib.crc32(head)))
    return b"".join([head, np.array([crc], "<u4").tobytes(), packed, table, words.tobytes()])


def decode_ids(data: bytes) -> np.ndarray:
    """The ids of ``encode_ids``; raises DamagedBlock if a block's checksum does not match."""
    magic, total, lanes, length, crc = np.frombuffer(data, "<u4", 5).tolist()
    if magic != MAGIC:
        raise DamagedBlock("not a block file of token ids")
    if not total:
        return np.zeros(0, np.uint32)
    body = 20 + length + 16 * lanes
    if zlib.crc32(data[20:body], zlib.crc32(data[:16])) != crc:
        raise DamagedBlock("the model does not match its checksum")
    model = _Model.unpacked(data[20:20 + length])
    table = np.frombuffer(data, "<u4", 4 * lanes, 20 + length).reshape(lanes, 4).astype(np.int64)
    words = np.append(np.frombuffer(data, "<u4", offset=body), np.uint32(0))
    at = np.cumsum(table[:, 1]) - table[:, 1]
    state = table[:, 3] << 32 | table[:, 2]
    id_of = np.repeat(np.arange(IDS, dtype=np.uint16), model.size[:-1])
    first, second = model.share[::3], model.share[::3] + model.share[1::3]  # where the order-2 and order-1 parts end
    share_mask, mask = (1 << SHARE_BITS) - 1, (1 << model.bits) - 1
    steps = -(-total // lanes)
    out = np.zeros((steps, lanes), np.uint16)
    one = two = np.zeros(lanes, np.uint16)
    for t in range(steps):
        found1, found2 = model.order1[one], model.order2[_context(one, two)]
        part = ((found2 >> 16) * LEVELS + (found1 >> 16)).astype(np.int64)
        slot = state & share_mask
        past2, past1 = slot >= first[part], slot >= second[part]
        part = part * 3 + past2 + past1
        state = model.share[part] * (state >> SHARE_BITS) + slot - model.share_start[part]
        slot = state & mask
        ids = id_of[slot]
        own = np.where(past1, ids, NO_ID).astype(np.int64)
        state = model.size[own] * (state >> model.bits) + slot - model.start[own]
        low = np.flatnonzero(state < LOW)
        state[low] = state[low] << 32 | words.take(at[low], mode="clip")
        at[low] += 1
        out[t] = ids = np.where(past1, ids, np.where(past2, found1, found2).astype(np.uint16))
        one, two = ids, one
    blocks = np.ascontiguousarray(out.T, "<u2")
    for k, crc in enumerate(table[:, 0].tolist()):
        if zlib.crc32(blocks[k]) != crc:
            raise DamagedBlock(f"block {k} does not match its checksum")
    return blocks.ravel()[:total].astype("<u4")
