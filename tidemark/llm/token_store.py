"""Token ids of documents in binary shards with a key index.

A shard is a pair of files:

* ``<name>.ids``: the ids of its documents in ascending order of their keys,
  one after the other, without any header, as little-endian 16-bit numbers
  (32-bit where the vocabulary needs them). A trainer can map it as it is.
* ``<name>.index``: for each document its key and the place of its first id,
  and a minimal perfect hash index from keys to documents.

Each task writes files of names that no other attempt uses, and returns them.
What a lost or repeated attempt leaves is never read.
"""

from __future__ import annotations

import io
import uuid
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.files import make_folder, open_to_write, read_all
from tidemark.llm.key_index import KeyIndex
from tidemark.llm.words import text_blocks

BLOCK_BYTES = 4 << 20
# Words whose ids a Python worker remembers.
REMEMBERED = 400_000
TAIL = "!#$%&*,.:;?|)"

_encoders: dict[str, WordEncoder] = {}


class WordEncoder:
    """Encodes whole texts with a tokenizer that never joins words across
    white space, by encoding each distinct word once.

    The vocabulary's split pattern keeps letters apart from other characters,
    so a word's closing punctuation is encoded apart from it. Words of plain
    letters need no normalising but lower case and go to the model directly."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, list[int]] = {}
        self.kind = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32

    @classmethod
    def of(cls, path: str) -> WordEncoder:
        if path not in _encoders:
            _encoders[path] = cls(path)
        return _encoders[path]

    def _ids(self, word: str) -> list[int]:
        ids = self.known.get(word)
        if ids is None:
            if word.isascii() and word.isalpha():
                ids = [t.id for t in self.tokenizer.model.tokenize(word)]
            else:
                ids = self.tokenizer.encode(word, add_special_tokens=False).ids
            self.known[word] = ids
        return ids

    def word_ids(self, word: str) -> list[int]:
        core = word.rstrip(TAIL)
        if len(core) < len(word) and core and core[-1].isascii() and core[-1].isalnum():
            return self._ids(core.lower() if core.isascii() else core) + self._ids(word[len(core) :])
        return self._ids(word.lower() if word.isascii() else word)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, each text closed by ``end_id``, and the number of ids of each text."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        words = pc.ascii_split_whitespace(texts)
        flat = words.flatten().dictionary_encode()
        ids = [self.word_ids(w) for w in flat.dictionary.to_pylist()] + [[end_id]]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        begins = np.cumsum(sizes) - sizes
        every = np.fromiter((i for x in ids for i in x), self.kind, int(sizes.sum()))
        count = pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        # the closing id goes in as one more word at the end of each text
        code = np.insert(flat.indices.to_numpy(zero_copy_only=False).astype(np.int64), np.cumsum(count), len(ids) - 1)
        size = sizes[code]
        total = np.append(0, np.cumsum(size))
        out = every[np.repeat(begins[code] - total[:-1], size) + np.arange(total[-1])]
        return out, np.diff(total[np.append(0, np.cumsum(count + 1))])


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the shards of ``docs`` and return their list: (shard, name,
    documents, tokens), the shards numbered in ascending order of keys.

    Keys are whole numbers. Rows with a null key come first; a repeated key
    has all its rows side by side, ordered by text. A null text counts as
    empty and holds the end id alone. An empty table gives no shards."""
    make_folder(folder)

    def write(batches):
        encoder, name = WordEncoder.of(tokenizer), f"tokens-{uuid.uuid4().hex}"
        keys, null, sizes, shard = [], [], [], TaskContext.get().partitionId()
        stream = None
        for batch in batches:
            if not batch.num_rows:
                continue
            stream = stream or open_to_write(f"{folder}/{name}.ids")
            keys.append(pc.fill_null(batch.column(0).cast(pa.int64()), 0).to_numpy())
            null.append(batch.column(0).is_null().to_numpy(zero_copy_only=False))
            for _, texts in text_blocks(batch.column(1), BLOCK_BYTES):
                ids, size = encoder.encode(texts, end_id)
                stream.write(ids.astype(ids.dtype.newbyteorder("<")).tobytes())
                sizes.append(size)
        if stream is None:
            return
        stream.close()
        keys, null, sizes = np.concatenate(keys), np.concatenate(null), np.concatenate(sizes)
        first = np.flatnonzero(~null & np.append(True, (keys[1:] != keys[:-1]) | null[:-1]))
        index = KeyIndex.build(keys[first], first)
        out = io.BytesIO()
        np.savez(out, keys=keys, null=null, starts=np.append(0, np.cumsum(sizes)), width=encoder.kind().itemsize, index=np.frombuffer(index.to_bytes(), np.uint8))
        with open_to_write(f"{folder}/{name}.index") as f:
            f.write(out.getvalue())
        yield pa.RecordBatch.from_pylist([{"shard": shard, "name": name, "documents": len(keys), "tokens": int(sizes.sum())}])

    rows = docs.select(F.col(id_col).cast("long").alias("key"), F.col(text_col).cast("string").alias("text"))
    rows = rows.repartitionByRange("key").sortWithinPartitions("key", "text")
    return rows.mapInArrow(write, "shard long, name string, documents long, tokens long")


class Shard:
    """One shard, for access by key or in order."""

    def __init__(self, folder: str, name: str):
        x = np.load(io.BytesIO(read_all(f"{folder}/{name}.index")))
        self.keys, self.null, self.starts = x["keys"], x["null"], x["starts"]
        self.index = KeyIndex.from_bytes(x["index"].tobytes())
        self.ids = np.frombuffer(read_all(f"{folder}/{name}.ids"), dtype=f"<u{int(x['width'])}")

    def rows_of(self, keys: np.ndarray) -> np.ndarray:
        """The first document of each key; -1 for keys of other shards."""
        return self.index.find(keys)

    def tokens(self, row: int) -> np.ndarray:
        return self.ids[self.starts[row] : self.starts[row + 1]]


def read_digests(spark: SparkSession, folder: str, shards: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, from the files.
    ``start`` counts the ids of all documents before it. ``shards`` is the list
    that ``write_tokens`` returned: one row for each file of many documents."""
    listed, before = [], 0
    for shard in sorted(shards.collect(), key=lambda r: r["shard"]):
        listed.append((shard["name"], before))
        before += shard["tokens"]

    def read(batches):
        for batch in batches:
            for name, begin in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                shard = Shard(folder, name)
                # every document is found through its key; further rows of a key follow its first one
                row = shard.rows_of(shard.keys)
                new = np.append(True, (shard.keys[1:] != shard.keys[:-1]) | (shard.null[1:] != shard.null[:-1]))[: len(row)]
                place = np.arange(len(row))
                row = np.where(shard.null, place, row + place - np.maximum.accumulate(np.where(new, place, 0)))
                crc = [zlib.crc32(shard.tokens(r).astype("<u4").tobytes()) for r in row]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard.keys, mask=shard.null), pa.array(begin + shard.starts[row]), pa.array(shard.starts[row + 1] - shard.starts[row]), pa.array(crc, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    files = spark.createDataFrame(listed, "name string, before long").repartition(max(1, len(listed)))
    return files.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
