"""Document fingerprints that are sensitive to edit distance: Order MinHash.

A document's k-mers are runs of two words, each numbered by its occurrence in the text, so
repetition counts. The k-mers with the least hashes are chosen and put back in text order;
hashes of neighbours make up the signature. Moving text around changes which chosen k-mers
are neighbours, so unlike plain MinHash the signature tells texts with the same words in
another order apart. Scripts that write no spaces between words count each character as one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# k-mers are packed into one number, so that sorting numbers sorts by hash, then by place.
_PLACE_BITS = 30
_PLACE = (1 << _PLACE_BITS) - 1
_SHORT_BITS = 63 - _PLACE_BITS
# Chinese, Japanese, Thai, Lao, Burmese and Khmer.
_UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsMyanmar}\p{IsKhmer}])"


def _packed(kmer: Column, place: Column) -> Column:
    return kmer.bitwiseAND(F.lit(~_PLACE).cast("long")).bitwiseOR(place)


def with_signature(frame: DataFrame, text: str, signature: str, chosen: int = 64) -> DataFrame:
    """``frame`` with ``signature`` (array<int>) for the string column ``text``.

    At most ``chosen`` k-mers are chosen. The last word of a text is a k-mer by itself. A
    null text, or one without words, has an empty signature. A column that is already named
    ``signature`` is replaced; all others stay.
    """
    col, runs = F.col(signature), max([signature, *frame.columns], key=len) + "_runs"
    whole = F.coalesce(F.col(text), F.lit(""))
    spaced = F.when(F.octet_length(whole) == F.char_length(whole), whole).otherwise(F.regexp_replace(whole, _UNSPACED, " $1 "))
    words = F.array_remove(F.split(spaced, r"[\x20\x09-\x0D]+"), "")
    frame = frame.withColumn(signature, F.transform(words, lambda word: F.xxhash64(word)))
    kmers = F.zip_with(col, F.slice(col, 2, F.size(col)), lambda a, b: F.xxhash64(a, b))
    frame = frame.withColumn(signature, F.sort_array(F.transform(kmers, lambda kmer, i: _packed(kmer, i.cast("long")))))

    # Equal k-mers are neighbours now. Each run of them is numbered from 0.
    def starts_run(kmer: Column, i: Column) -> Column:
        return (i == 0) | (F.shiftright(kmer, _PLACE_BITS) != F.shiftright(F.get(col, i - 1), _PLACE_BITS))

    starts = F.filter(F.transform(col, lambda kmer, i: F.when(starts_run(kmer, i), i).otherwise(-1)), lambda i: i >= 0)
    frame = frame.withColumn(runs, starts)

    def numbered(start: Column, after: Column) -> Column:
        return F.transform(F.slice(col, start + 1, F.coalesce(after, F.size(col)) - start), lambda kmer, n: _packed(
            F.xxhash64(F.shiftright(kmer, _PLACE_BITS), n), kmer.bitwiseAND(_PLACE)))

    numbered_runs = F.flatten(F.zip_with(runs, F.slice(runs, 2, F.size(runs)), numbered))
    least = F.slice(F.sort_array(numbered_runs), 1, chosen)
    in_order = F.sort_array(F.transform(least, lambda kmer: F.shiftleft(kmer.bitwiseAND(_PLACE), _SHORT_BITS).bitwiseOR(
        F.shiftrightunsigned(kmer, 64 - _SHORT_BITS))))
    frame = frame.withColumn(signature, F.transform(in_order, lambda kmer: kmer.bitwiseAND((1 << _SHORT_BITS) - 1)))
    return frame.withColumn(signature, F.zip_with(col, F.slice(col, 2, F.size(col)), lambda a, b: F.hash(a, b))).drop(runs)


def fingerprint(signature: Column) -> Column:
    """A signature as text."""
    return F.array_join(F.transform(signature, lambda part: F.hex(part)), " ")


def likeness(left: Column, right: Column) -> Column:
    """Share of two signatures' hashes that both have, 0 to 1; two empty ones are alike."""
    union = F.size(F.array_union(left, right))
    return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(left, right)) / F.greatest(union, F.lit(1)))
