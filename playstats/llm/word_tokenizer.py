"""Tokenizers of the `tokenizers` library whose pre-tokens never reach across the start of a word."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from playstats.llm.batches import byte_view
from playstats.llm.chunk_table import ID_LIST_TYPE, split_into_chunks

# The last byte but one of each white space character beyond ASCII, in UTF-8.
_MULTIBYTE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
_PROBE_TEXT = "Of the  New York\n \nco-op's 1 234,5 caf\xe9s\xa0!  ok.\nYes.\n\n"


@lru_cache(maxsize=2)
def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@dataclass(frozen=True)
class WordTokenizer:
    """The content of a tokenizer's JSON file, which travels with the tasks."""

    definition: str
    separators: bytes

    @classmethod
    def load(cls, path: str | Path) -> WordTokenizer:
        """Read a tokenizer. It is refused if a trial text gets other ids word by word than as a whole.

        Words are cut at line breaks too, unless the tokenizer joins those to what precedes them.
        """
        definition = Path(path).read_text(encoding="utf-8")
        probe = pa.array([_PROBE_TEXT])
        for loaded in (cls(definition, b" \n"), cls(definition, b" ")):
            if (
                loaded.segment(loaded.split(probe).values).values
                == loaded.segment(probe).values
            ):
                return loaded
        raise ValueError(f"The tokens of {path} depend on neighbouring words")

    def vocabulary_size(self) -> int:
        return max(_load_tokenizer(self.definition).get_vocab().values()) + 1

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Cut before each separator that is sure not to follow white space. Only those two characters decide."""
        data, offsets = byte_view(texts)
        spaces = np.flatnonzero(
            np.any([data == separator for separator in self.separators], axis=0)
        )
        last, last_but_one = (data.take(spaces - back, mode="clip") for back in (1, 2))
        is_cut = np.zeros(len(data), bool)
        is_cut[spaces] = (last > ord(" ")) & (
            (last < 0x80) | ~np.isin(last_but_one, _MULTIBYTE_SPACE_BYTES)
        )
        return split_into_chunks(data, offsets, is_cut)

    def segment(self, chunks: pa.Array) -> pa.ListArray:
        encode = _load_tokenizer(self.definition).encode
        return pa.array(
            [
                encode(chunk, add_special_tokens=False).ids
                for chunk in chunks.to_pylist()
            ],
            ID_LIST_TYPE,
        )
