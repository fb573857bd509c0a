"""Token counts under a unigram vocabulary, without building the tokens.

The best split of a text is the one whose pieces have the highest total score.
An Aho-Corasick automaton finds all vocabulary pieces in one pass; each position
carries only the best score so far and its number of pieces. No piece spans the
start of a word, so words are split on their own and counted once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .byte_pair import text_lists

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
UNSCORED = -1e8
MAX_KEPT = 600_000


def read_pieces(path: str) -> dict[str, float]:
    """Pieces and scores of a vocabulary file.

    Pieces that the file gives no usable score get the lowest of the others, so
    that sums of scores stay exact.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special = lambda i: model.is_unknown(i) or model.is_control(i) or model.is_byte(i) or model.is_unused(i)
    scores = {model.id_to_piece(i): model.get_score(i) for i in range(model.vocab_size()) if not special(i)}
    lowest = min(s for s in scores.values() if s > UNSCORED)
    return {piece: max(score, lowest) for piece, score in scores.items()}


class PieceCounter:
    """Counts the pieces of the best split. The last MAX_KEPT distinct words at most are remembered.

    Of equally good splits, the one whose last piece starts first wins. A
    character outside the vocabulary counts as its UTF-8 bytes and scores
    UNKNOWN_PENALTY below the lowest piece.
    """

    def __init__(self, pieces: dict[str, float]):
        self.pieces = pieces
        joined = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in pieces)
        apart = "".join(c for c in "\n\t\r" if not any(c in piece and len(piece) > 1 for piece in pieces))
        words = rf"{SPACE}*[^{SPACE}{apart}]+|{SPACE}+" + (f"|[{apart}]" if apart else "")
        self.words = re.compile(r"(?s:.+)" if joined else words)
        self._prepare()

    def _prepare(self) -> None:
        self.unknown = min(self.pieces.values()) - UNKNOWN_PENALTY
        self.automaton = ahocorasick.Automaton()
        for piece, score in self.pieces.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.counts: dict[str, int] = {}

    def __reduce__(self):
        return PieceCounter, (self.pieces,)

    def count_word(self, word: str) -> int:
        best, count = [0.0], [0]
        found = self.automaton.iter(word)
        end, match = next(found, (len(word), None))
        for at, char in enumerate(word):
            top, pieces = float("-inf"), 0
            while end == at:
                length, score = match
                score += best[at + 1 - length]
                if score > top:
                    top, pieces = score, count[at + 1 - length] + 1
                end, match = next(found, (len(word), None))
            if char not in self.pieces and best[at] + self.unknown > top:
                top, pieces = best[at] + self.unknown, count[at] + len(char.encode())
            best.append(top)
            count.append(pieces)
        return count[-1]

    def count(self, text: str) -> int:
        if not text:
            return 0
        counts, total = self.counts, 0
        for word in self.words.findall(SPACE + text.replace(" ", SPACE)):
            n = counts.get(word)
            if n is None:
                if len(counts) >= MAX_KEPT:
                    counts.clear()
                n = counts[word] = self.count_word(word)
            total += n
        return total


def count_tokens(docs: DataFrame, pieces: dict[str, float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id_col, n_chars and n_tokens of each row.

    Texts are read as they are, with a space put before the first word. Null
    and empty texts have no tokens. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PieceCounter(pieces))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = shared.value
        for batch in batches:
            chars, tokens = [], []
            for texts in text_lists(batch.column("text")):
                chars += map(len, texts)
                tokens += map(counter.count, texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(chars, pa.int64()), pa.array(tokens, pa.int64())], names=["id", "n_chars", "n_tokens"]
            )

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {kind}, n_chars long, n_tokens long").withColumnRenamed("id", id_col)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of all documents under the 32,000-piece vocabulary."""
    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), pieces)
