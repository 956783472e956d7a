"""Rearrange texts so that a model learns to fill in their middle.

A text is cut at two random token boundaries into prefix, middle and suffix.
The middle moves to the end, behind marks that say which part is which. A
token is a run of ASCII letters or any other single character, so no word is
cut in two.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.boundaries import PositionSet
from tidemark.llm.words import text_blocks, text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
RESULT = "n_tokens long, form string, prefix_chars long, middle_chars long, output string"

_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])


def token_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each byte, and the end, whether a token or a text begins there."""
    letter = _LETTER[data]
    begins = np.ones(len(data) + 1, dtype=bool)
    begins[:-1] = (data & 0xC0) != 0x80
    begins[1:-1] &= ~(letter[1:] & letter[:-1])
    begins[offsets] = True
    return begins


def draws(seed: str, key) -> list[int]:
    """Four numbers below 2**32 that depend on the seed and the key alone."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def _rearrange(text: bytes, begins: np.ndarray, draw: list[int], plain_percent: int, suffix_first_percent: int) -> tuple:
    """(n_tokens, form, prefix_chars, middle_chars, output) of one text."""
    places = PositionSet(begins)
    n = len(places) - 1
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    if not text or any(m in text for m in marks) or draw[2] % 100 >= 100 - plain_percent:
        return n, "plain", None, None, text
    first, last = (places.select(k) for k in sorted((draw[0] % (n + 1), draw[1] % (n + 1))))
    prefix, middle, suffix = text[:first], text[first:last], text[last:]
    chars = [len(part.decode()) for part in (prefix, middle)]
    if draw[3] % 100 < suffix_first_percent:
        return n, "spm", *chars, b"".join((marks[1], suffix, marks[0], prefix, marks[2], middle))
    return n, "psm", *chars, b"".join((marks[0], prefix, marks[1], suffix, marks[2], middle))


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: str = "1", plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """``docs`` without its text, with n_tokens, ``form`` (plain, psm or spm:
    the order of prefix, suffix and middle), prefix_chars, middle_chars and
    ``output``, the rearranged text.

    The cuts depend on the seed and the row's id alone, so equal ids are cut
    alike. ``plain_percent`` of the texts stay as they are, as do empty ones and
    those that hold a mark. A null text counts as empty, a null id as an empty
    string. Columns of the result's names in ``docs`` are replaced."""
    names = [field.split()[0] for field in RESULT.split(", ")]
    kept = [c for c in docs.columns if c not in (*names, text_col)]
    rows = docs.select(*kept, F.col(id_col).alias("_key"), F.col(text_col).alias("_text"))

    def cut(batches):
        for batch in batches:
            for row, texts in text_blocks(batch.column(len(kept) + 1)):
                data, offsets = text_bytes(texts)
                begins, raw = token_boundaries(data, offsets), data.tobytes()
                keys = batch.column(len(kept)).slice(row, len(texts)).to_pylist()
                found = [
                    _rearrange(raw[a:z], begins[a : z + 1], draws(seed, key), plain_percent, suffix_first_percent)
                    for key, a, z in zip(keys, offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)
                ]
                kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
                new = [pa.array(values, kind) for values, kind in zip(zip(*found, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.slice(row, len(texts)).columns[: len(kept)], *new], [*kept, *names])

    schema = docs.select(*kept).schema
    for field in RESULT.split(", "):
        schema = schema.add(*field.split())
    return rows.mapInArrow(cut, schema)


def restored_text(form: Column, output: Column) -> Column:
    """The text that ``fill_in_middle`` rearranged. Each mark stands once in
    the output of a text that isn't plain."""
    last, head = F.substring_index(output, MIDDLE, -1), F.substring_index(output, MIDDLE, 1)
    part = lambda mark, other: F.substring_index(F.substring_index(head, mark, -1), other, 1)
    rebuilt = F.concat(part(PREFIX, SUFFIX), last, part(SUFFIX, PREFIX))
    return F.when(form == "plain", output).otherwise(rebuilt)
