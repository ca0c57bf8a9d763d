"""Document fingerprints by winnowing, in Spark's own functions.

A text's k-grams are runs of ``gram`` words.  In scripts without spaces each letter is a word, and
long words elsewhere count as several.  Of every ``window`` hashes in a row, the smallest is
chosen, and of equal ones the rightmost.  Texts that share ``gram + window - 1`` words in a row
thus share a fingerprint entry.  Each entry keeps the position of its first word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 4
WINDOW = 8
# An entry is one number: 31 bits of the hash above 32 bits that fall as the position rises, so
# that the smallest number is the smallest hash and among equal ones the rightmost.
LAST = (1 << 32) - 1


# Scripts that put no spaces between words.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
# A letter of these, or any other word, or up to 20 letters of it.
WORD = rf"[{UNSPACED}]|[^\s{UNSPACED}]{{1,20}}+"


def _let(value: Column, then) -> Column:
    """``then(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), then)[0]


def chosen(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """The chosen entries of a text in order, as numbers (see :data:`LAST`).

    A text with fewer words than a gram, or fewer grams than a window, has a single one: places
    beyond the end are null, which hashes and minima skip.
    """
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), 0)

    def starts(items: Column, size: int) -> Column:
        return F.sequence(F.lit(0), F.greatest(F.size(items) - size, F.lit(0)))

    def grams(hashed: Column) -> Column:
        number = lambda i: F.xxhash64(*[F.get(hashed, i + k) for k in range(gram)]).bitwiseAND(F.lit((1 << 31) - 1))
        return F.transform(starts(hashed, gram), lambda i: F.shiftleft(number(i), 32).bitwiseOR(F.lit(LAST) - i))

    def least(numbers: Column) -> Column:
        if window == 1:
            return numbers
        return F.transform(starts(numbers, window), lambda i: F.least(*[F.get(numbers, i + k) for k in range(window)]))

    found = _let(_let(F.transform(words, lambda word: F.xxhash64(word)), grams), least)
    return F.when(text.rlike(r"\S"), F.array_distinct(found)).otherwise(F.array().cast("array<bigint>"))


def entries(numbers: Column) -> Column:
    """Chosen numbers as (hash, position of the first word, from 0)."""
    place = lambda n: (F.lit(LAST) - n.bitwiseAND(F.lit(LAST))).cast("int")
    return F.transform(numbers, lambda n: F.struct(F.shiftright(n, 32).cast("int").alias("hash"), place(n).alias("position")))


def hashes(numbers: Column) -> Column:
    """The distinct hashes of chosen numbers."""
    return F.array_distinct(F.transform(numbers, lambda n: F.shiftright(n, 32).cast("int")))


def likeness(one: Column, other: Column) -> Column:
    """The share of equal hashes among all of two fingerprints' distinct ones; 1 for two empty ones."""
    both = F.size(F.array_intersect(one, other))
    total = F.size(one) + F.size(other) - both
    return F.when(total == 0, F.lit(1.0)).otherwise(both / F.greatest(total, F.lit(1)))


def fingerprints(documents: DataFrame, id: str = "doc_id", text: str = "text", gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Each document's fingerprint: its id and ``fingerprint``, an array of (hash, position).

    Null and empty texts and those without words have an empty one.  Equal texts have equal
    fingerprints.  There is a row for every row of ``documents``, without a shuffle.
    """
    return documents.select(F.col(id), entries(chosen(F.col(text), gram, window)).alias("fingerprint"))
