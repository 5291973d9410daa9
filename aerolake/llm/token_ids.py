"""Token ids of whole texts with a public tokenizer, fast enough for bulk jobs.

The tokenizer is a `tokenizers` JSON file whose splitting never crosses white
space, as word-level BPE files with dropped white space do.  The ids of a text
are then the ids of its space-separated chunks in order, and a chunk seen
before costs one dictionary lookup instead of a run of the tokenizer.  Texts
in which that would not hold (control characters that only some libraries call
white space, or special tokens spelled out in the text) are encoded whole, so
the ids always equal those of `Tokenizer.encode(text, add_special_tokens=False)`.
"""

from __future__ import annotations

import os
import re
import struct

from pyspark.sql import SparkSession

#: Chunks remembered per Python worker; beyond it the memory starts afresh.
MAX_CHUNKS = 600_000

#: Words whose ids are their merges alone: nothing is left to normalise or split.
LOWER_WORD = re.compile("[a-z\xdf-\xf6\xf8-\xff]+")
#: Marks that end a word; letters and marks are always split, so they may stand apart.
#: It begins with a mark and looks back from there, so the search skips all else at once.
LAST_MARKS = re.compile(r"[.,;:!?*$%&#|](?<=[^\W\d_].)[.,;:!?*$%&#|]*(?=\s|$)")
#: Byte-level models spell the bytes 127 to 160 and 173 as the characters from 289 on, in order.
BYTE_SYMBOLS = {b: 289 + i for i, b in enumerate([*range(127, 161), 173])}
#: Some libraries count these as white space, others don't.
SEPARATORS = re.compile("[\x1c-\x1f]")


def default_tokenizer() -> str:
    """Path of the word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack(ids: list[int]) -> bytes:
    """Little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class TokenizerFile:
    """A tokenizer file's text, and the encoder that each Python process builds from it."""

    def __init__(self, text: str):
        self.text, self._encoder = text, None

    def __getstate__(self) -> dict:
        return {"text": self.text, "_encoder": None}

    def encoder(self) -> "IdEncoder":
        if self._encoder is None:
            self._encoder = IdEncoder(self.text)
        return self._encoder


class SharedTokenizer:
    """A tokenizer file read once on the driver and sent to the executors.

    Encoders belong to the broadcast, so Spark frees them with it once other work goes on.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        with open(path or default_tokenizer(), encoding="utf-8") as f:
            self._file = spark.sparkContext.broadcast(TokenizerFile(f.read()))

    def encoder(self) -> "IdEncoder":
        """The encoder of this Python process (built at its first use)."""
        return self._file.value.encoder()


class IdEncoder:
    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._model = self._tokenizer.model
        self._special = [t.content.lower() for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._known: dict[str, bytes] = {}

    def _run(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [pack(x.ids) for x in found]

    def _learn(self, chunks: list[str]) -> None:
        """Remember the ids of new chunks; plain lower-case words go straight to the merge model."""
        other = []
        for c in chunks:
            if LOWER_WORD.fullmatch(c):
                symbols = c if c.isascii() else c.encode().decode("latin-1").translate(BYTE_SYMBOLS)
                self._known[c] = pack([t.id for t in self._model.tokenize(symbols)])
            else:
                other.append(c)
        self._known.update(zip(other, self._run(other), strict=True))

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; a null text has none."""
        if not text:
            return b""
        lower = text.lower()
        if SEPARATORS.search(text) or any(s in lower for s in self._special):
            return self._run([text])[0]
        try:
            text.encode("latin-1")
            text = lower  # one to one within these characters, and the tokenizer does the same
        except UnicodeEncodeError:
            pass
        chunks, known = LAST_MARKS.sub(r" \g<0>", text).split(), self._known
        new = list(set(chunks).difference(known))
        if new:
            if len(known) + len(new) > MAX_CHUNKS:
                known.clear()
                new = list(set(chunks))
            self._learn(new)
        return b"".join(map(known.__getitem__, chunks))
