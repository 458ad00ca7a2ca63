"""Convert texts to templates by replacing numbers, names and units with typed placeholders."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tierwise.llm.texts import RaggedArray, TextBatch, factorize, mix64

LITERAL, NUMBER, NAME, UNIT = range(4)

# Punctuation and symbols stripped from both ends of a word.
_PUNCTUATION = string.punctuation + "¡¿«»‘’‚“”„–—…€£¥° "

_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
    billion
""".split()

# Units are only recognized directly after a number. Entries in `_UNIT_NAMES` also match with a plural "s".
_UNIT_NAMES = """
    second minute hour day week month year millimeter millimetre centimeter centimetre meter metre kilometer
    kilometre yard mile acre hectare milligram gram kilogram ounce pound ton tonne milliliter millilitre liter
    litre cup pint quart gallon cent dollar euro peso rupee degree watt volt joule calorie byte
""".split()
_UNITS = [
    *_UNIT_NAMES,
    *(f"{name}s" for name in _UNIT_NAMES),
    *"""
    ms s sec min h hr hrs mm cm m km inch inches foot feet ft yd mi mg g kg oz lb lbs ml l mph km/h m/s
    usd eur gbp yen percent kb mb gb
    """.split(),
]

# Common sentence starters, which are not classified as names when capitalized.
_SENTENCE_STARTERS = """
    a after all an and as at before but by calculate each every find for from given he her his how i if in
    it its let of on she so suppose that the their then there these they this to we what when where which
    while who why with you
""".split()


def tokenize(column: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's word hashes, ignoring case and surrounding punctuation, and their token types.

    A number is a number word or starts with a digit. A name is any other capitalized word that is not
    a common sentence starter. Punctuation-only words are dropped.
    """
    spans = TextBatch(column).words()
    words = spans.hashes()
    codes, unique_indices = factorize(words.values)
    stripped = pc.utf8_trim(spans.strings(unique_indices), _PUNCTUATION)
    lowercased = pc.utf8_lower(stripped)
    initials = pc.utf8_slice_codeunits(stripped, 0, 1)

    def to_mask(condition: pa.BooleanArray) -> np.ndarray:
        return condition.to_numpy(zero_copy_only=False)

    def is_in(vocabulary: list[str]) -> np.ndarray:
        return to_mask(pc.is_in(lowercased, pa.array(vocabulary)))

    is_number = to_mask(pc.utf8_is_numeric(initials)) | is_in(_NUMBER_WORDS)
    is_name = to_mask(pc.utf8_is_upper(initials)) & ~is_in(_SENTENCE_STARTERS)
    tokens = words.holding(codes).where(to_mask(pc.not_equal(stripped, ""))[codes])
    token_types = np.select([is_number, is_name], [NUMBER, NAME], LITERAL).astype(
        np.int8
    )[tokens.values]

    after_number = np.setdiff1d(
        np.flatnonzero(token_types == NUMBER) + 1, tokens.bounds
    )
    token_types[after_number[is_in(_UNITS)[tokens.values[after_number]]]] = UNIT
    return (
        tokens.holding(TextBatch(lowercased).wholes().hashes().values[tokens.values]),
        token_types,
    )


def with_placeholders(words: RaggedArray, token_types: np.ndarray) -> RaggedArray:
    """Replace every number, name and unit with the placeholder hash for its token type."""
    placeholders = mix64(np.arange(UNIT + 1, dtype=np.uint64))
    return words.holding(
        np.where(token_types == LITERAL, words.values, placeholders[token_types])
    )
