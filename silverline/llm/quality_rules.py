"""Rule-based cleaning that looks at lines first.

Every line is tried against punctuation, navigation and boilerplate rules.
Lines that fail are removed, and a document that loses too much of its text
this way is rejected. Nothing is shuffled: a document is judged by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from silverline.llm import words as w
from silverline.sources.tables import read_table

#: A document with fewer words is rejected.
MIN_WORDS = 50
#: A document is rejected if more than this share of its words stands in repeated 3-word windows.
MAX_REPEATED = 0.5
#: A document is rejected if its failing lines hold more than this share of its words.
MAX_LOST = 0.5
#: A line fails if more than this share of its words carries symbols, ends in
#: doubled marks, is a separator, or repeats the word before it.
MAX_NOISE = 0.3
#: A line of at most this many words fails if it holds a boilerplate phrase.
NOTICE_WORDS = 20
BOILERPLATE = (
    r"(?:^|[^\pL\pN])(?:accept all cookies|we use cookies|cookie policy|privacy policy|terms of use|terms of service|click here|read more|"
    r"sign up|log in|subscribe|enable javascript|lorem ipsum|skip to content|share this|back to top)(?:$|[^\pL\pN])"
)
#: Marks that end a sentence, by script: Latin and others, Armenian, Arabic, Syriac, Devanagari,
#: Burmese, Ethiopic, Mongolian; then those that need no space behind them.
STOPS, WIDE_STOPS = ".!?…‼‽⁇⁈⁉։؟۔܀܁܂।॥၊။።፧᠃᠉", "。！？｡．"
#: What may follow them: closing quotes and brackets, emphasis, and references such as [12], [a] or ².
AFTER = r"(?:[\"'”’“‘»«)\]}*_]| ?\[[\pL\pN][\pL\pN ,–-]{0,11}\]|[⁰¹²³⁴-⁹†‡])*"
#: A line has to end like a sentence; scripts without such marks pass.
ENDED = rf"(?:[{STOPS}{WIDE_STOPS}:]{AFTER}|[\p{{Thai}}\p{{Lao}}\p{{Khmer}}\p{{Myanmar}}\p{{Tibetan}}])[\s\pZ]*$"
SENTENCE = rf"[{STOPS}]{AFTER}(?:[\s\pZ]|$)|[{WIDE_STOPS}]"
#: Text with a sentence end for every so many words is prose, though its last sentence may be cut off.
SENTENCE_WORDS = 40
#: Menu entries have at most this many words on average, and a menu at least so many entries.
ENTRY_WORDS, MENU_ENTRIES = 5, 4
SEPARATOR = r"[\s\pZ][|/\\·•›»>~–—-]+[\s\pZ]"

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, lost_words long, kept boolean, cleaned string"
)


def _noisy_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Words with symbols, doubled marks at their end, or equal to the word before."""
    symbols = np.concatenate(([0], np.cumsum(SYMBOLS[data])))
    noisy = symbols[ends] > symbols[starts]
    final = data[ends - 1]
    noisy |= (ends - starts > 1) & (final == data[np.maximum(ends - 2, 0)]) & ((final == ord("!")) | (final == ord("?")))
    noisy[1:] |= hashes[1:] == hashes[:-1]
    return noisy


def _unended(lines: pa.Array, in_line: np.ndarray, of_doc: np.ndarray) -> np.ndarray:
    """Lines without an end mark, except long prose that is cut off and sentences wrapped over several lines."""
    filled = in_line > 0
    open_end = filled & ~pc.match_substring_regex(lines, ENDED).to_numpy(zero_copy_only=False)
    sentences = pc.count_substring_regex(lines, SENTENCE).to_numpy()
    prose = (in_line > NOTICE_WORDS) & (sentences * SENTENCE_WORDS >= in_line)

    begins = np.append(True, filled[1:] != filled[:-1])
    begins[of_doc[:-1]] = True
    paragraphs = np.append(np.flatnonzero(begins), len(lines))
    goes_on = np.append(pc.match_substring_regex(lines, r"^[\s\pZ]*\p{Ll}").to_numpy(zero_copy_only=False)[1:], False)
    goes_on[paragraphs[1:] - 1] = False
    wrapped = 2 * w.sum_rows(open_end & goes_on, paragraphs) > w.sum_rows(open_end, paragraphs)
    wrapped &= w.sum_rows(sentences, paragraphs) * SENTENCE_WORDS >= w.sum_rows(in_line, paragraphs)
    return open_end & ~prose & ~(wrapped[w.rows_of(paragraphs)] & (in_line > ENTRY_WORDS))


def _menus(lines: pa.Array, in_line: np.ndarray, of_doc: np.ndarray, unended: np.ndarray) -> np.ndarray:
    """Lines of short entries between separators, and runs of short lines that mostly lack an end mark."""
    entries = pc.count_substring_regex(lines, SEPARATOR).to_numpy() + 1
    menu = (entries >= MENU_ENTRIES) & (in_line <= ENTRY_WORDS * entries)
    filled = np.flatnonzero(in_line > 0)
    if len(filled):
        short, doc = in_line[filled] <= ENTRY_WORDS, w.rows_of(of_doc)[filled]
        run = np.cumsum(np.append(False, (short[1:] != short[:-1]) | (doc[1:] != doc[:-1])))
        size, without = np.bincount(run), np.bincount(run, unended[filled])
        menu[filled[short & ((size >= MENU_ENTRIES) & (2 * without > size))[run]]] = True
    return menu


def _judge(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = pc.fill_null(batch.column("text"), "")
    split = pc.split_pattern(texts, "\n")
    lines, of_doc = split.flatten(), split.offsets.to_numpy().astype(np.int64)
    of_doc -= of_doc[0]
    data, offsets = w.text_bytes(lines)
    starts, ends, by_line = w.find_runs(data, offsets)
    hashes = w.hash_runs(data, starts, ends)
    by_doc = by_line[of_doc]
    n_words = np.diff(by_doc)
    in_line = np.diff(by_line)

    points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    word_chars = w.sum_rows(points[ends] - points[starts], by_doc)
    n_symbols = w.sum_rows(SYMBOLS[data], offsets[of_doc])

    whole = w.hash_runs(data, offsets[:-1], offsets[1:])
    earlier, _ = w.repeated(whole, w.rows_of(of_doc))
    copied = earlier & (in_line > 0)

    windows, at, by_window = w.ngram_hashes(hashes, by_doc, 3)
    _, twice = w.repeated(windows, w.rows_of(by_window))
    covered = np.zeros(len(hashes), bool)
    for k in range(3):
        covered[at[twice] + k] = True
    n_repeat_words = w.sum_rows(covered, by_doc)

    noise = w.sum_rows(_noisy_words(data, starts, ends, hashes), by_line)
    unended = _unended(lines, in_line, of_doc)
    fails = copied | (noise > MAX_NOISE * in_line) | unended | _menus(lines, in_line, of_doc, unended)
    short = np.flatnonzero((in_line > 0) & (in_line <= NOTICE_WORDS) & ~fails)
    notice = pc.match_substring_regex(lines.take(pa.array(short)), BOILERPLATE, ignore_case=True)
    fails[short[notice.to_numpy(zero_copy_only=False)]] = True

    lost = w.sum_rows(np.where(fails, in_line, 0), of_doc)
    base_failed = (n_words < MIN_WORDS) | (n_repeat_words > MAX_REPEATED * n_words)
    kept = ~base_failed & (lost <= MAX_LOST * n_words)
    left = np.concatenate(([0], np.cumsum(~fails)))[of_doc]
    cleaned = pc.binary_join(pa.ListArray.from_arrays(pa.array(left, pa.int32()), lines.filter(pa.array(~fails)).cast(pa.string())), "\n")
    columns = {
        "doc_id": batch.column("doc_id"),
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": n_symbols,
        "n_dup_lines": w.sum_rows(copied, of_doc),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "lost_words": lost,
        "kept": kept,
        "cleaned": cleaned,
    }
    return pa.RecordBatch.from_pydict(columns)


def judge_documents(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its counts, verdict and cleaned text.

    ``n_words`` and ``word_chars`` (code points) are of words between ASCII
    white space; ``n_symbols`` counts ``#*$%&|<>``; ``n_dup_lines`` lines equal
    to an earlier one; ``n_repeat_words`` words in 3-word windows found twice.
    ``base_failed`` marks short or repetitive texts, ``lost_words`` is what the
    failing lines hold, ``kept`` the verdict and ``cleaned`` the other lines.
    A null or empty text has no words, so it fails. Repeated rows are each judged.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_judge, w.slices(batches))

    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(run, SCHEMA)


def keep_clean_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, all columns kept, with failing lines removed
    from ``text``. ``n_chars``, where there, follows the new text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.slices(batches):
            ids = pa.nulls(batch.num_rows, pa.int64())
            verdict = _judge(pa.RecordBatch.from_pydict({"doc_id": ids, "text": batch.column("text")}))
            changed = {"text": verdict.column("cleaned"), "n_chars": pc.utf8_length(verdict.column("cleaned"))}
            columns = [changed[f.name].cast(f.type) if f.name in changed else batch.column(f.name) for f in batch.schema]
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema).filter(verdict.column("kept"))

    return docs.mapInArrow(run, docs.schema)


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts and verdict for every document, to see what cleaning rejects and why."""
    return judge_documents(read_table(spark, tables_dir, "documents")).drop("cleaned")
