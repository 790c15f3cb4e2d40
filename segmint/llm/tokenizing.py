"""Token ids of whole texts, from a tokenizer file of the ``tokenizers`` library.

The file is read once on the driver and sent to the executors as text, so it need not exist
there. A byte-level tokenizer encodes each piece of its split pattern on its own; pieces repeat
a lot, so their ids are remembered, and the new pieces of many texts go through the tokenizer in
one call. Any other tokenizer encodes each text as a whole. Both give the library's own ids.
"""

from __future__ import annotations

import json
import os
import sys
from array import array
from types import ModuleType

import numpy as np
import regex
from tokenizers import Tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"
_REMEMBERED_PIECES = 200_000
# The split pattern of byte-level tokenizers.
_PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's content; by default the 50k byte-level one in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def _splits_bytewise(tokenizer: Tokenizer) -> bool:
    config = json.loads(tokenizer.to_str())
    split = config.get("pre_tokenizer") or {}
    plain = not config.get("normalizer") and all(t["special"] for t in config.get("added_tokens", []))
    return plain and split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")


class Encoder:
    """Gives ids as little-endian unsigned 32-bit integers.

    Strings of special tokens inside a text are ordinary text; none are added.
    """

    def __init__(self, content: str):
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.encode_special_tokens = True
        self._bytewise = _splits_bytewise(self.tokenizer)
        self._known: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype="<u4").tobytes() if sys.byteorder == "big" else array("I", x.ids).tobytes() for x in found]

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a null text has none."""
        if not self._bytewise:
            return self._ids([t or "" for t in texts])
        pieces = [_PIECES.findall(t or "") for t in texts]
        new = list(set().union(*pieces) - self._known.keys())
        self._known.update(zip(new, self._ids(new), strict=True))
        out = [b"".join(map(self._known.__getitem__, p)) for p in pieces]
        if len(self._known) > _REMEMBERED_PIECES:
            for piece in new:
                del self._known[piece]
        return out

    def encode(self, text: str | None) -> bytes:
        return self.encode_all([text])[0]


def shared_encoder(content: str) -> Encoder:
    """One encoder for each worker process, so that later tasks find the pieces of earlier ones.

    A function reaches a worker with a copy of its module's variables, so what the process keeps
    lies in a module of its own, which need not be installed there.
    """
    kept = vars(sys.modules.setdefault("_shared_encoders", ModuleType("_shared_encoders")))
    if content not in kept:
        kept[content] = Encoder(content)
    return kept[content]
