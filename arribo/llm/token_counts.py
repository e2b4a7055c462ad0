"""Token counts of a SentencePiece BPE vocabulary without producing ids.

Each word is merged with a priority queue over a linked list of symbols:
the adjacent pair whose merged piece ranks best is joined first, the leftmost
on ties.  The token count of a word is its number of initial symbols minus
its number of merges.  No piece of the vocabulary reaches across the start
of a run of spaces, so words are counted alone and their counts are cached.
"""

from __future__ import annotations

import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField

from arribo.llm.batches import add_columns, utf8

SPACE = "▁"
CACHED_WORDS = 400_000
CACHED_LENGTH = 64


class PieceCounter(dict):
    """Maps a word to its number of tokens, counting it when first seen.

    At most CACHED_WORDS words of up to CACHED_LENGTH characters are held;
    a full cache starts anew.
    """

    def __init__(self, ranks: dict[str, float]):
        super().__init__()
        self.ranks = ranks
        self.words = _word_pattern(ranks)

    def __missing__(self, word: str) -> int:
        count = self.merged_count(word)
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = count
        return count

    def merged_count(self, word: str) -> int:
        ranks = self.ranks
        # A character outside the vocabulary is spelled as its UTF-8 bytes.
        count = len(word) if word.isascii() and word.isalnum() else sum(
            1 if char in ranks else len(char.encode()) for char in word
        )
        size = [1] * len(word)
        before = list(range(-1, len(word) - 1))
        after = [*range(1, len(word)), -1]
        queue = [
            (ranks[pair], left, 2)
            for left in range(len(word) - 1)
            if (pair := word[left : left + 2]) in ranks
        ]
        heapify(queue)
        while queue:
            _, left, length = heappop(queue)
            right = after[left]
            if not size[left] or right < 0 or size[left] + size[right] != length:
                continue  # one of the two was merged with another symbol since
            count -= 1
            size[left], size[right] = length, 0
            follower = after[left] = after[right]
            if follower >= 0:
                before[follower] = left
                pair = word[left : follower + size[follower]]
                if pair in ranks:
                    heappush(queue, (ranks[pair], left, len(pair)))
            leader = before[left]
            if leader >= 0:
                pair = word[leader : left + length]
                if pair in ranks:
                    heappush(queue, (ranks[pair], leader, len(pair)))
        return count

    def count(self, text: str) -> int:
        """Tokens of a whole text; an empty one has none."""
        if not text:
            return 0
        return sum(map(self.__getitem__, self.words((SPACE + text).replace(" ", SPACE))))


def _word_pattern(ranks: dict[str, float]):
    """Split texts only where no piece of the vocabulary can reach across."""
    if any(SPACE in piece.lstrip(SPACE) for piece in ranks):
        return lambda text: [text]
    if any("\n" in piece and len(piece) > 1 for piece in ranks):
        return re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall
    return re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n").findall


@lru_cache(maxsize=2)
def load_counter(model_file: str) -> PieceCounter:
    """Read a BPE model with byte fallback and identity normalisation."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    return PieceCounter({model.id_to_piece(i): -model.get_score(i) for i in ids})


def count_tokens(docs: DataFrame, model_file: str, text_col: str = "text") -> DataFrame:
    """Add ``n_tokens``, the tokens of each whole text under the model.

    The model file is shipped to the executors.  A null or empty text has 0
    tokens.  Other columns stay; a column named ``n_tokens`` is replaced.
    """
    docs.sparkSession.sparkContext.addFile(model_file)
    name = model_file.rpartition("/")[2]

    def compute(batch: pa.RecordBatch):
        counter = load_counter(SparkFiles.get(name))
        texts = batch.column(batch.schema.get_field_index(text_col))
        return [pa.array([counter.count(text.decode()) for text in utf8(texts)], pa.int64())]

    return add_columns(docs, [StructField("n_tokens", LongType())], compute)
