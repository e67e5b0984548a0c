"""Token counts under a unigram vocabulary, without tokenising every word anew.

Distinct words are put into a trie. The best segmentation of a prefix does not
depend on what follows, so its score is computed once for all words that begin
with it; where a word ends, the trie holds its number of tokens. A document's
count is the sum over its words.

The trie is laid out in sorted order: the prefixes of the word at hand are the
path from the root, and the next word keeps the part of the path that it shares.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from mensura.llm.tables import column_types, slices

BEGIN = "▁"  # marks the begin of a word in the vocabulary


def read_scores(model_file: str) -> dict[str, float]:
    """The pieces of a sentencepiece vocabulary with their log-probabilities.

    Merge vocabularies list pieces by falling frequency and store no
    probabilities; a piece's probability is then taken as the inverse of its
    place in the list (Zipf's law).
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [
        (model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    ]
    if all(score == int(score) for _, score in pieces):
        total = math.log(sum(1 / (2 - s) for _, s in pieces))
        return {piece: -math.log(2 - score) - total for piece, score in pieces}
    return dict(pieces)


class Trie:
    """Counts the tokens of words given in sorted order."""

    def __init__(self, scores: dict[str, float]) -> None:
        self.scores = scores
        lengths: dict[str, set[int]] = {}
        for piece in scores:
            lengths.setdefault(piece[-1], set()).add(len(piece))
        self.lengths = {last: sorted(found) for last, found in lengths.items()}
        # A character without a piece is spelled in bytes, each rarer than any piece.
        self.byte_score = min(scores.values(), default=0.0) - 1.0
        self.word, self.best, self.count = "", [0.0], [0]

    def tokens(self, word: str) -> int:
        """The number of tokens of the best segmentation; of equally good ones, the fewest."""
        best, count, scores, lengths = self.best, self.count, self.scores, self.lengths
        shared, last = 0, self.word
        for a, b in zip(word, last):
            if a != b:
                break
            shared += 1
        del best[shared + 1 :], count[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            char = word[end - 1]
            size = len(char.encode("utf-8", "replace"))
            top, fewest = best[end - 1] + size * self.byte_score, count[end - 1] + size
            for length in lengths.get(char, ()):
                if length > end:
                    break
                score = scores.get(word[end - length : end])
                if score is not None:
                    score += best[end - length]
                    tokens = count[end - length] + 1
                    if score > top or (score == top and tokens < fewest):
                        top, fewest = score, tokens
            best.append(top)
            count.append(fewest)
        self.word = word
        return count[-1]


def count_tokens(docs: DataFrame, model_file: str, most_words: int = 1_000_000) -> DataFrame:
    """doc_id, n_words and n_tokens of every row of `docs`.

    Words are split at ASCII white space. A null text has none. Repeated rows
    stay repeated. A task remembers the counts of up to about `most_words` words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = read_scores(model_file)
        known: dict[bytes, int] = {}
        for batch in batches:
            words_of, tokens_of = [], []
            for _, texts in slices(batch.column("text")):
                split = [text.split() for text in texts]
                if len(known) > most_words:
                    known.clear()
                new = set().union(*split).difference(known)
                trie = Trie(scores)
                for word in sorted(new):  # UTF-8 sorts like its characters
                    known[word] = trie.tokens(BEGIN + word.decode("utf-8", "replace"))
                words_of += map(len, split)
                tokens_of += [sum(map(known.__getitem__, words)) for words in split]
            columns = [batch.column("doc_id"), pa.array(words_of, pa.int64()), pa.array(tokens_of, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_tokens"])

    schema = column_types(docs, "doc_id") + ", n_words bigint, n_tokens bigint"
    return docs.select("doc_id", "text").mapInArrow(run, schema)
