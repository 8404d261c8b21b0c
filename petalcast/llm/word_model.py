"""Words of the corpus under a model of trusted text, and words that only distrusted text uses.

An interpolated modified Kneser-Ney model over word pairs is written as one weight per n-gram, so that a
text's log probability is a sum over its n-grams.  Weights and the texts' n-grams are dealt to shards by
n-gram and meet there; no task holds the whole table, and the number of shards follows the input.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petalcast.llm.common import ROWS_AT_ONCE, passing, saved, small_side

#: Letters of text whose n-grams one shard takes.
LETTERS_A_SHARD = 30_000_000
#: N-grams are dealt in so many rounds, one after the other.  Each stores a few numbers per text and frees its
#: shuffle files, so that only this part of all n-grams is on disk at a time.
ROUNDS = 3
#: Shards of a round of a small input.  Each text gets a row per shard that has n-grams of it, so more would not help.
LEAST_SHARDS = 6
#: Stands before the first and after the last word.
EDGE = 0x5851F42D4C957F2D
#: Texts whose n-grams are packed together.
TEXTS_A_PACK = 10 * ROWS_AT_ONCE
#: Texts hashed together, few enough for their arrays to stay in the processor's cache.
TEXTS_AT_ONCE = 25
#: Ranges of a shard's n-grams.  Only one of them is unpacked at a time.
RANGES = 16
#: A range of a pack: each different n-gram, as the step from the one before, with the number of texts that have it,
#: then text and occurrences of each of those.
RANGE = {"grams": "<u8", "held": "<u4", "of": "<u2", "n": "<u4"}
#: A pack: hash and trust (0 unknown, 1 trusted, 2 distrusted) of each of its texts, and its ranges.
PACK = pa.schema([("shard", pa.int64()), ("texts", pa.binary()), ("trust", pa.binary()), ("ranges", pa.list_(pa.struct(
    [("n_grams", pa.int64()), ("n_entries", pa.int64()), ("packed", pa.binary())])))])
LETTER = np.array([chr(c).isalpha() or c > 127 for c in range(256)])
FACTOR = 0x9E3779B97F4A7C15


def powers(factor: int, n: int) -> np.ndarray:
    """``factor`` to the power of 0 to n - 1, modulo 2 ** 64."""
    out = np.full(n, factor, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


#: Powers of the factor and of its inverse for the bytes of usual texts.
POWERS, INVERSE = (powers(f, 2 ** 18) for f in (FACTOR, pow(FACTOR, -1, 2 ** 64)))


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-case words of letters of all texts in order, each text between two edges, and where
    each text starts."""
    data = [(t or "").lower().encode("utf-8", "surrogatepass") for t in texts]
    units = np.frombuffer(b" ".join([b"", *data, b""]), dtype=np.uint8)
    letter = LETTER[units]
    edges = np.flatnonzero(letter[1:] != letter[:-1]) + 1
    first, end = edges[::2], edges[1::2]
    before = np.searchsorted(first, np.cumsum([1, *[len(d) + 1 for d in data]]))  # words before each text
    out = np.full(len(first) + 2 * len(data), EDGE, dtype=np.uint64)
    if len(first):
        # a word's sum of letters times powers is that of all letters up to its end, less that up to its start
        rising, falling = POWERS, INVERSE
        if len(units) > len(rising):
            rising, falling = powers(FACTOR, len(units)), powers(pow(FACTOR, -1, 2 ** 64), len(units))
        sums = np.cumsum(units * rising[:len(units)], dtype=np.uint64)
        mixed = (sums[end - 1] - sums[first - 1]) * falling[first - 1]
        for _ in range(2):
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        text = np.repeat(np.arange(len(data)), np.diff(before))
        out[np.arange(len(mixed)) + 2 * text + 1] = mixed ^ (mixed >> np.uint64(32))
    return out, before[:-1] + 2 * np.arange(len(data))


def word_pairs(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Both words of each pair of neighbours, edges included, and the number of its text."""
    words, starts = word_hashes(texts)
    follows = np.ones(len(words), dtype=bool)
    follows[starts] = False
    second = np.flatnonzero(follows)
    return words[second - 1], words[second], np.repeat(np.arange(len(starts)), np.diff([*starts, len(words)]) - 1)


def word_gram(word: Column) -> Column:
    """Number of a single word, as ``pack_grams`` computes it.  Words are odd, pairs even."""
    return word.bitwiseOR(F.lit(1))


def pair_gram(first: Column, second: Column) -> Column:
    """Number of a word pair, as ``pack_grams`` computes it."""
    return first.bitwiseXOR(F.shiftleft(second, 1)).bitwiseAND(F.lit(-2))


def gram_shard(gram: Column, shards: int) -> Column:
    """Shard of an n-gram.  Each shard has a range of the unsigned numbers."""
    return F.shiftright(F.shiftrightunsigned(gram, 32) * F.lit(shards).cast("long"), 32)


def pack_grams(text_hashes: list[int], trust: list[int], texts: pa.Array, shards: int, taken: range) -> Iterator[dict]:
    """A row of ``PACK`` for each of those of all ``shards`` that are ``taken``.

    The closing edge counts as a word.  Copies of a text go once.
    """
    known: dict[int, tuple[int, int]] = {}
    for row, (text_hash, label) in enumerate(zip(text_hashes, trust)):
        at, other = known.get(text_hash, (row, 0))
        known[text_hash] = at, max(label, other)
    texts = texts.take(pa.array([row for row, _ in known.values()], type=pa.int64()))
    hashes, labels = np.array(list(known), dtype="<i8"), np.array([label for _, label in known.values()], dtype="<u1")
    low, high = (np.uint64(-(-(k << 32) // shards)) for k in (taken.start, taken.stop))
    parts = []
    for at in range(0, len(texts), TEXTS_AT_ONCE):
        first, second, of = word_pairs(texts.slice(at, TEXTS_AT_ONCE).to_pylist())
        for grams in (second | np.uint64(1), (first ^ (second << np.uint64(1))) & ~np.uint64(1)):
            on = (grams >> np.uint64(32) >= low) & (grams >> np.uint64(32) < high)
            parts.append((grams[on], (of[on] + at).astype(np.uint16)))
    grams, of = (np.concatenate(c) for c in zip(*parts))
    order = np.argsort(grams, kind="stable")  # the texts of an n-gram stay in order
    grams, of = grams[order], of[order]
    new = np.diff(grams, prepend=~grams[:1]) != 0
    entries = np.flatnonzero(new | (np.diff(of, prepend=of[:1]) != 0))
    n, of, new = np.diff(entries, append=len(grams)), of[entries], np.flatnonzero(new[entries])
    grams = grams[entries[new]]
    held = np.diff(new, append=len(entries))
    place = (grams >> np.uint64(32)) * np.uint64(shards * RANGES) >> np.uint64(32)
    bounds = np.searchsorted(place, np.arange(taken.start * RANGES, taken.stop * RANGES + 1, dtype=np.uint64))
    new, codec = np.append(new, len(entries)), pa.Codec("zstd", 1)
    for k, shard in enumerate(taken):
        cuts = bounds[k * RANGES:(k + 1) * RANGES + 1]
        if cuts[0] == cuts[-1]:
            continue
        have = np.zeros(len(hashes), dtype=bool)
        have[of[new[cuts[0]]:new[cuts[-1]]]] = True
        number, ranges = np.cumsum(have) - 1, []
        for a, b in zip(cuts, cuts[1:]):
            found = {"grams": np.diff(grams[a:b], prepend=np.uint64(0)), "held": held[a:b],
                     "of": number[of[new[a]:new[b]]], "n": n[new[a]:new[b]]}
            # bytes of equal weight lie side by side, as most numbers are small
            data = b"".join(found[c].astype(kind).view(np.uint8).reshape(-1, np.dtype(kind).itemsize).T.tobytes() for c, kind in RANGE.items())
            ranges.append({"n_grams": int(b - a), "n_entries": int(new[b] - new[a]), "packed": codec.compress(data, asbytes=True)})
        yield {"shard": shard, "texts": hashes[have].tobytes(), "trust": labels[have].tobytes(), "ranges": ranges}


def unpack_range(n_grams: int, n_entries: int, packed: pa.Buffer) -> dict[str, np.ndarray]:
    """A range of a pack, with whole n-grams."""
    sizes = dict(zip(RANGE, (n_grams, n_grams, n_entries, n_entries)))
    data = np.frombuffer(pa.Codec("zstd").decompress(packed, sum(n * np.dtype(RANGE[c]).itemsize for c, n in sizes.items())), dtype=np.uint8)
    out, at = {}, 0
    for c, n in sizes.items():
        width = np.dtype(RANGE[c]).itemsize
        out[c] = np.ascontiguousarray(data[at:at + n * width].reshape(width, n).T).view(RANGE[c]).ravel()
        at += n * width
    out["grams"] = np.cumsum(out["grams"], dtype=np.uint64)
    return out


def sum_weights(packs: pa.Table, model: pa.Table, shards: int, unseen: float) -> dict[str, np.ndarray]:
    """What one shard knows of each text in ``packs``; ``model`` has the weights ``w`` of its n-grams ``g``.

    The shard's ranges are unpacked one after the other, so it needs little more memory than its packs.
    """
    hashes, labels = ([np.frombuffer(v.as_buffer(), dtype=kind) for v in packs.column(c)] for c, kind in (("texts", "<i8"), ("trust", "<u1")))
    firsts = np.cumsum([0, *[len(h) for h in hashes]])
    texts, once, at = np.unique(np.concatenate([np.zeros(0, np.int64), *hashes]), return_index=True, return_inverse=True)
    trust, first_copy = np.zeros(len(texts), np.uint8), np.zeros(len(at), dtype=bool)
    np.maximum.at(trust, at, np.concatenate([np.zeros(0, np.uint8), *labels]))
    first_copy[once] = True  # copies of a text count once
    grams, weights = model.column("g").to_numpy().view(np.uint64), model.column("w").to_numpy()
    range_of = ((grams >> np.uint64(32)) * np.uint64(shards * RANGES) >> np.uint64(32)) % np.uint64(RANGES)
    n_words, log_p, distrust = np.zeros(len(texts), np.int64), np.zeros(len(texts)), np.zeros(len(texts))
    ranges = [v.values for v in packs.column("ranges")]
    for k in range(RANGES):
        cut = [unpack_range(r.field("n_grams")[k].as_py(), r.field("n_entries")[k].as_py(), r.field("packed")[k].as_buffer()) for r in ranges]
        if not any(len(p["grams"]) for p in cut):
            continue
        found, gram = np.unique(np.concatenate([p["grams"] for p in cut]), return_inverse=True)
        gram = np.repeat(gram, np.concatenate([p["held"] for p in cut]))
        row = np.concatenate([p["of"] + first for p, first in zip(cut, firsts)])
        on = first_copy[row]
        gram, text, n = gram[on], at[row[on]], np.concatenate([p["n"] for p in cut])[on].astype(np.int64)
        good, bad = (np.bincount(gram[trust[text] == label], minlength=len(found)) for label in (1, 2))
        is_word = (found & np.uint64(1)).astype(np.int64)
        weight = np.where(is_word == 1, unseen, 0.0)
        here = np.flatnonzero(range_of == k)
        if len(here):
            here = here[np.argsort(grams[here])]
            known, place = grams[here], np.searchsorted(grams[here], found)
            place = np.minimum(place, len(known) - 1)
            weight = np.where(known[place] == found, weights[here][place], weight)
        n_words += np.bincount(text, n * is_word[gram], len(texts)).astype(np.int64)
        log_p += np.bincount(text, n * weight[gram], len(texts))
        np.maximum.at(distrust, text, ((bad + 1) / (good + bad + 2))[gram])
    return {"text_hash": texts, "n_words": n_words, "word_log_p": log_p, "distrust": distrust}


def count_pairs(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Occurrences ``c`` of each pair of words ``a``, ``b`` in all texts."""
    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_A_PACK):
                parts = [word_pairs(batch.column(0).slice(k, min(TEXTS_AT_ONCE, at + TEXTS_A_PACK - k)).to_pylist())[:2]
                         for k in range(at, min(at + TEXTS_A_PACK, batch.num_rows), TEXTS_AT_ONCE)]
                pairs = pa.table({name: np.concatenate(c).view(np.int64) for name, c in zip("ab", zip(*parts))})
                counted = pairs.group_by(["a", "b"]).aggregate([([], "count_all")]).rename_columns(["a", "b", "c"])
                yield from counted.combine_chunks().to_batches()

    return texts.select(text_col).mapInArrow(run, "a long, b long, c long").groupBy("a", "b").agg(F.sum("c").alias("c"))


def gram_weights(texts: DataFrame, text_col: str = "text") -> tuple[DataFrame, float]:
    """Weight ``w`` of each n-gram ``g`` of the texts, and that of a word they do not have.

    The log probability of any text is the sum of the weights of its words and word pairs: a word's weight is
    its log probability alone and the log back-off of what follows it, a pair's weight what the pair adds.
    """
    from petalcast.llm.kneser_ney import discounts

    def discounted(table: DataFrame) -> Column:
        d = [max(x, 0.01) for x in discounts(table)]
        return F.when(F.col("c") == 1, d[0]).when(F.col("c") == 2, d[1]).otherwise(d[2])

    with passing(count_pairs(texts, text_col), "word-pairs") as pairs:
        words = saved(pairs.groupBy("b").agg(F.count(F.lit(1)).alias("c")), "words")
        off = discounted(words)
        whole = words.agg(F.sum("c").alias("total"), F.sum(off).alias("off"), F.count(F.lit(1)).alias("n")).first()
        total = float(whole["total"] or 1)
        unseen = (whole["off"] or total) / total / (whole["n"] + 1)
        alone = words.select("b", ((F.col("c") - off) / total + unseen).alias("p"))
        off = discounted(pairs)
        contexts = saved(pairs.groupBy("a").agg(F.sum("c").alias("total"), F.sum(off).alias("off")).select(
            "a", "total", (F.col("off") / F.col("total")).alias("backoff")), "word-contexts")
        alone, contexts = small_side(alone, 100_000), small_side(contexts, 100_000)
        gram = pair_gram(F.col("a"), F.col("b"))
        parts = []
        for k in range(ROUNDS):  # joined in parts, as many words need a shuffle of all their pairs by each word
            adds = pairs.where(gram_shard(gram, ROUNDS) == k).join(contexts, "a").select(
                "b", gram.alias("g"), ((F.col("c") - off) / F.col("total") / F.col("backoff")).alias("share"))
            parts.append(saved(adds.join(alone, "b").select("g", F.log1p(F.col("share") / F.col("p")).cast("float").alias("w")), "pair-weights"))
        of_words = contexts.join(alone, F.col("a") == F.col("b")).select(
            word_gram(F.col("a")).alias("g"), F.log(F.col("backoff") * F.col("p")).cast("float").alias("w"))
        return reduce(DataFrame.unionAll, parts, saved(of_words, "word-weights")), math.log(unseen)


def score_words(docs: DataFrame, weights: DataFrame, unseen: float, n_letters: int) -> DataFrame:
    """Per different text: ``text_hash``, ``n_words``, ``word_log_p``, and ``distrust``.

    ``docs`` has text_hash, trust (see ``PACK``) and text.  ``distrust`` is the highest smoothed share of
    distrusted texts among the labelled ones that have one of the text's n-grams.
    """
    in_a_round = max(LEAST_SHARDS, -(-n_letters // (LETTERS_A_SHARD * ROUNDS)))
    shards = in_a_round * ROUNDS
    result = {"text_hash": pa.int64(), "n_words": pa.int64(), "word_log_p": pa.float64(), "distrust": pa.float64()}

    def one_round(taken: range) -> DataFrame:
        def deal(batches):
            for batch in batches:
                for at in range(0, batch.num_rows, TEXTS_A_PACK):
                    part = batch.slice(at, TEXTS_A_PACK)
                    for pack in pack_grams(part.column(0).to_pylist(), part.column(1).to_pylist(), part.column(2), shards, taken):
                        yield pa.RecordBatch.from_pylist([pack], schema=PACK)

        def meet(packs: pa.Table, model: pa.Table) -> pa.Table:
            found = sum_weights(packs, model, shards, unseen)
            return pa.table({c: pa.array(found[c], type=kind) for c, kind in result.items()})

        dealt = docs.select("text_hash", "trust", "text").mapInArrow(
            deal, "shard long, texts binary, trust binary, ranges array<struct<n_grams: long, n_entries: long, packed: binary>>")
        model = weights.select(gram_shard(F.col("g"), shards).alias("shard"), "g", "w").where(
            F.col("shard").between(taken.start, taken.stop - 1))
        return dealt.groupBy("shard").cogroup(model.groupBy("shard")).applyInArrow(
            meet, "text_hash long, n_words long, word_log_p double, distrust double").groupBy("text_hash").agg(
            F.sum("n_words").alias("n_words"), F.sum("word_log_p").alias("word_log_p"), F.max("distrust").alias("distrust"))

    rounds = [saved(one_round(range(k, k + in_a_round)), "word-sums") for k in range(0, shards, in_a_round)]
    return reduce(DataFrame.unionAll, rounds).groupBy("text_hash").agg(
        F.sum("n_words").alias("n_words"), F.sum("word_log_p").alias("word_log_p"), F.max("distrust").alias("distrust"))
