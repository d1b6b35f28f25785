"""Token counts of whole texts, without keeping the tokens.

Texts arrive in Arrow batches and leave as one number each. A batch is worked
off in runs of about equal bytes. Texts are split where no piece of the
vocabulary can reach across, so a text of any length is encoded as many short
strings, and a string seen before is not encoded again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece as spm
from pyspark.sql import Column
from pyspark.sql import functions as F

from possum.llm.text_arrays import byte_runs

#: A single space between two other characters. The next string loses the space,
#: as the tokenizer puts one before every string that it is given.
WORD_BREAK = re.compile(r"(?<=[^ ▁]) (?=[^ ▁])")


def breaks_at_spaces(tokenizer: spm.SentencePieceProcessor) -> bool:
    """Whether texts may be cut at ``WORD_BREAK`` without changing any token."""
    crossing = re.compile("[^▁]▁")
    pieces = (tokenizer.id_to_piece(i) for i in range(tokenizer.get_piece_size()))
    joined = tokenizer.encode("a b") == tokenizer.encode("a") + tokenizer.encode("b")
    return joined and not any(crossing.search(p) for p in pieces)


def count_tokens(text: Column, model: bytes, run_bytes: int = 4_000_000, known_strings: int = 400_000) -> Column:
    """Tokens of each text under the SentencePiece ``model`` (a model file's bytes).

    The count is that of the library for the whole text, without begin or end
    tokens. Null and empty texts have 0. ``known_strings`` bounds the memory of
    strings already counted; it does not change any result.
    """

    @F.arrow_udf("bigint")
    def lengths(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = spm.SentencePieceProcessor(model_proto=model)
        split = WORD_BREAK.split if breaks_at_spaces(tokenizer) else lambda whole: [whole]
        known: dict[str, int] = {}
        for batch in batches:
            counts: list[int] = []
            for run in byte_runs(batch, run_bytes):
                strings = [split(x) if x else [] for x in run.to_pylist()]
                if len(known) > known_strings:
                    known.clear()
                new = list({s for own in strings for s in own if s not in known})
                known.update(zip(new, map(len, tokenizer.encode(new, num_threads=1))))
                counts += [sum(map(known.__getitem__, own)) for own in strings]
            yield pa.array(counts, pa.int64())

    return lengths(text)
