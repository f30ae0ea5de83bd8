"""Count tokens using a published vocabulary file, versioned by its content hash."""

import base64
import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from blockwatt.llm.mixing import word_count
from blockwatt.llm.text import Texts

# Pre-tokenization pattern for byte-level BPE. It is not stored in tiktoken rank files.
BYTE_BPE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matches up to 32,768 characters, stopping at the end of a word, which no byte-level token crosses.
_TEXT_CHUNK_PATTERN = re.compile(
    r".{1,32768}(?:\Z|(?<=\S)(?=[ \t\r\n]))|.{32768}", re.DOTALL
)


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer ``version`` and a function that counts the tokens in a text column."""

    version: str
    count: Callable[[Column], Column]


WORD_TOKENIZER = Tokenizer("words@1", word_count)


def load_tokenizer(spark: SparkSession, path: str | Path) -> Tokenizer:
    """Load a ``.tiktoken``, ``.json`` or ``.model`` vocabulary from the driver's local filesystem.

    The file is broadcast to the executors, and its digest becomes part of the version. Special
    tokens are neither added nor recognised, and null or empty text has no tokens. Long texts are
    not truncated, but ``.tiktoken`` files force a split after 32,768 characters without a word end.
    """
    path = Path(path)
    if path.suffix not in _LOADERS:
        raise ValueError(f"{path.name} is none of {', '.join(_LOADERS)}")
    content = path.read_bytes()
    loader = _LOADERS[path.suffix]
    broadcast_vocab = spark.sparkContext.broadcast(content)

    @arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_tokens = loader(broadcast_vocab.value)
        for batch in batches:
            texts = (
                text.tobytes().decode(errors="replace") for text in Texts.of(batch)
            )
            yield pa.array(map(count_tokens, texts), pa.int64())

    return Tokenizer(f"{path.stem}@{hashlib.sha256(content).hexdigest()[:12]}", count)


def _load_tiktoken(content: bytes) -> Callable[[str], int]:
    pairs = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    encoding = tiktoken.Encoding(
        "ranks", pat_str=BYTE_BPE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: sum(
        len(encoding.encode_ordinary(chunk))
        for chunk in _TEXT_CHUNK_PATTERN.findall(text)
    )


def _load_huggingface(content: bytes) -> Callable[[str], int]:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _load_sentencepiece(content: bytes) -> Callable[[str], int]:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda text: len(processor.encode(text))


_LOADERS = {
    ".tiktoken": _load_tiktoken,
    ".json": _load_huggingface,
    ".model": _load_sentencepiece,
}
