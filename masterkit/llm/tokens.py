"""Token ids of whole Arrow columns of text under a public byte-level BPE vocabulary.

The ids are those of the vocabulary's own tokenizer, reached faster. A piece that starts at a single space and ends
before the next one always has the same ids, so each distinct piece of a batch is encoded once and its ids are copied
to every place where it stands. Texts in which a space touches other white space are encoded whole.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from masterkit.llm.textbytes import pieces

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXT_END = {"<|endoftext|>": 50256}
SPACE_BY_SPACE = r" ([\s\x0b\x{85}\p{Z}]|$)"
CHUNK_BYTES = 8 << 20


def vocabulary(folder: str | None = None) -> str:
    """Path of the 50k byte-level vocabulary's ranks in ``folder`` (default: the folder that TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def copied(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``values[starts[i] : starts[i] + counts[i]]`` for every i, one after another."""
    ends = np.cumsum(counts)
    return values[np.repeat(starts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)]


class ColumnTokenizer:
    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=TEXT_END)
        self.token_bytes = np.zeros(self.encoding.max_token_value + 1, np.int64)
        for table in (ranks, TEXT_END):
            for token, rank in table.items():
                self.token_bytes[rank] = len(token)

    def encode(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, allowed_special="all")

    def encode_column(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts on end, and the offsets of each text in them. NULL counts as empty."""
        parts = [self._encode(column.slice(part.first, len(part))) for part in pieces(column, CHUNK_BYTES)]
        ids = np.concatenate([np.zeros(0, np.uint32), *(p[0] for p in parts)])
        return ids, np.concatenate([[0], np.cumsum(np.concatenate([np.zeros(0, np.int64), *(p[1] for p in parts)]))]).astype(np.int64)

    def _encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        column = pc.fill_null(column, "")
        whole = pc.match_substring_regex(column, SPACE_BY_SPACE).to_numpy(zero_copy_only=False)
        split = pc.split_pattern(pc.if_else(pa.array(whole), "", column), " ")
        firsts = np.frombuffer(split.buffers()[1], np.int32)[split.offset : split.offset + len(split) + 1].astype(np.int64)
        coded = split.values.dictionary_encode()
        codes = coded.indices.to_numpy()[firsts[0] : firsts[-1]].astype(np.int64)
        firsts = firsts - firsts[0]
        words = coded.dictionary

        solid = words.filter(pc.not_equal(words, ""))
        ids = self.encode(" " + pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(solid)], pa.int32()), solid), " ")[0].as_py())
        sizes = pc.binary_length(words).to_numpy().astype(np.int64)
        ends = np.searchsorted(np.cumsum(self.token_bytes[ids]), np.cumsum(np.where(sizes > 0, sizes + 1, 0)), side="right")
        counts = np.diff(ends, prepend=0)
        starts = ends - counts

        # The first piece of a text has no space before it; texts to be encoded whole have only this one.
        alone = [self.encode(text if all_of_it else word) for text, word, all_of_it in zip(
            _only(column, whole), words.take(pa.array(codes[firsts[:-1]])).to_pylist(), whole, strict=True)]
        lone = np.array([len(x) for x in alone], np.int64)
        starts, counts = starts[codes], counts[codes]
        starts[firsts[:-1]] = len(ids) + np.cumsum(lone) - lone
        counts[firsts[:-1]] = lone
        total = np.concatenate([[0], np.cumsum(counts)])
        return copied(np.concatenate([ids, *alone]), starts, counts), total[firsts[1:]] - total[firsts[:-1]]


def _only(column: pa.Array, wanted: np.ndarray) -> list[str | None]:
    """The values at the wanted places, None at the others."""
    return pc.if_else(pa.array(wanted), column, None).to_pylist()
