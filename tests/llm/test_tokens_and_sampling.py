"""Token windows, tokenizer alignment and importance resampling against plain versions on small made-up texts."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tablelearn.llm import alignment, queries, resampling, windows
from tablelearn.llm.vocabularies import byte_letters
from tests.llm.test_corpus import prose

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder of tokenizer files")


@pytest.fixture(scope="module")
def odd_texts(spark):
    """Null and empty texts, special strings, odd white space, rare characters, a long text, a repeated row, a null id, clashing names."""
    texts = ["Some plain words, don't they?", None, "", "a <|endoftext|> b <s> c </s> <unk>", "  two  blanks\n\n\tand tabs \r\n ", "zażółć 日本語 😀 ½ ﬁ",
             " begins blank", prose(1, 3000), prose(2, 400), "x" * 3000, "▁ mark", "the the the a", prose(3, 25).upper(), "\x00 nul", "a  b "]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)] + [(8, prose(2, 400), "x", "y"), (None, prose(4, 30), "x", "y")]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, length string").repartition(3)


def test_differencing_balances_and_keeps_every_length():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 257, 800).tolist()
    sums = np.bincount(windows.differencing(lengths, 100), lengths, 100)
    assert sums.sum() == sum(lengths) and sums.max() - sums.min() < 20
    packed = np.bincount(windows.balanced(lengths, 1024), lengths)
    assert packed.max() <= 1024 and sum(lengths) / (1024 * len(packed)) > 0.97
    assert len(set(windows.balanced([600, 600, 600], 1000).tolist())) == 3
    assert len(windows.balanced([], 10)) == 0


def test_windows_hold_every_token_once(spark, odd_texts):
    definition = queries.tokenizer_file("byte_bpe_50k.json", FOLDER).decode()
    tokenizer = Tokenizer.from_str(definition)
    found = windows.pack_tokens(odd_texts, definition, 256).collect()
    texts, filled = defaultdict(list), defaultdict(list)
    for r in found:
        texts[r.id].append((r.start, np.frombuffer(r.ids, "<u4").tolist(), r.text_tokens))
        filled[r.window_id].append((r.offset, r.length))
        assert len(r.ids) == 4 * r.length > 0
    for row in odd_texts.distinct().collect():
        expected = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0]
        times = 2 if row.doc_id == 8 else 1
        pieces = sorted(texts[row.doc_id])[::times]
        assert [i for _, ids, _ in pieces for i in ids] == expected and {n for *_, n in pieces} == {len(expected)}
        assert [start for start, *_ in pieces] == np.cumsum([0, *(len(ids) for _, ids, _ in pieces)])[:-1].tolist()
    for pieces in filled.values():
        ends = np.cumsum([length for _, length in sorted(pieces)])
        assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert windows.pack_tokens(odd_texts.where("false"), definition, 256).count() == 0


def test_perfect_hash_numbers_keys_without_gaps():
    keys = np.unique(np.random.default_rng(2).integers(0, 1 << 62, 20_000))
    numbers = alignment.PerfectHash(keys)
    assert sorted(numbers(keys).tolist()) == list(range(len(keys)))
    assert alignment.PerfectHash(keys[:0])(keys[:0]).tolist() == []
    with pytest.raises(KeyError):
        numbers(np.array([-5]))


def test_alignment_matches_a_plain_version(odd_texts):
    definition, model = queries.tokenizer_file("byte_bpe_50k.json", FOLDER).decode(), queries.tokenizer_file("piece_bpe_32k.model", FOLDER)
    one, two = Tokenizer.from_str(definition), SentencePieceProcessor(model_proto=model)
    one.encode_special_tokens = True
    letters = byte_letters()
    count, results = Counter(), []
    for row in odd_texts.collect():
        text = row.text or ""
        a = one.encode(" " + text, add_special_tokens=False) if text else None
        a = list(zip(a.ids, [bytes(letters[c] for c in t) for t in a.tokens])) if a else []
        b = [(i, bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode())
             for i, p in ((i, two.id_to_piece(i)) for i in two.encode(text))]
        if not text or any(b"".join(t for _, t in side) != (" " + text).encode() for side in (a, b)):
            a = b = []
        ends = [dict(zip(np.cumsum([len(t) for _, t in side]).tolist(), range(1, len(side) + 1))) for side in (a, b)]
        shared = sorted(ends[0].keys() & ends[1].keys())
        links = [(a[ends[0][e] - 1][0], b[ends[1][e] - 1][0]) for e in shared]
        count.update(links)
        groups, x, y = [], 0, 0
        for e in shared:
            groups.append(",".join(str(i) for i, _ in a[x:ends[0][e]]) + "|" + ",".join(str(i) for i, _ in b[y:ends[1][e]]))
            x, y = ends[0][e], ends[1][e]
        results.append((str(row.doc_id), len(a), len(b), links, ";".join(groups)))
    best = Counter()
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    expected = [(i, a, b, len(links), len(links), sum(count[k] == best[k[1]] for k in links), sum(count[k] for k in links), groups)
                for i, a, b, links, groups in results]
    found = [(str(r[0]), *r[1:]) for r in alignment.align_tokenizers(odd_texts, definition, model).collect()]
    assert sorted(found) == sorted(expected)
    assert sum(r[1] > 0 for r in expected) > 8
    assert alignment.align_tokenizers(odd_texts.where("false"), definition, model).count() == 0


@pytest.mark.parametrize("longest", [1, 2])
def test_resampling_matches_a_plain_version(spark, odd_texts, longest):
    texts = odd_texts.distinct()
    target = spark.createDataFrame([(prose(2, 60),), (None,), ("the a the",)], "text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def features(text):
        words = word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % 500 for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    held = {r.doc_id: features(r.text) for r in texts.collect()}
    s, t = Counter(b for _, f in held.values() for b in f), Counter(b for r in target.collect() for b in features(r.text)[1])
    S, T = sum(s.values()), sum(t.values())
    expected = {}
    for i, (n, f) in held.items():
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (S + 500) / ((s[b] + 1) * (T + 500)))) for b in f)
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        expected[i] = (n, len(f), weight, None if i is None else weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))))
    order = sorted((i for i, v in expected.items() if i is not None and v[0] >= 20), key=lambda i: (-expected[i][3], i))
    ranks = {i: k for k, i in enumerate(order[:len(order) * 80 // 100], 1)}
    found = {r.id: tuple(r) for r in resampling.resample(texts, target, 80, longest, 500, seed=7).collect()}
    assert found == {i: (i, *v[1:], ranks.get(i)) for i, v in expected.items()} and len(ranks) >= 2
    assert resampling.resample(texts.where("false"), target, 80, longest, 500).count() == 0


def test_ngrams_across_blocks_of_words(monkeypatch):
    texts = [b"a b c d e", b"", b"f", b"g h i"]
    whole = Counter((n, int(o), int(b)) for owner, bucket, n in resampling.ngram_buckets(texts, 3, 10**6) for o, b in zip(owner, bucket))
    monkeypatch.setattr(resampling, "BLOCK_WORDS", 2)
    cut = Counter((n, int(o), int(b)) for owner, bucket, n in resampling.ngram_buckets(texts, 3, 10**6) for o, b in zip(owner, bucket))
    assert cut == whole and sum(whole.values()) == 9 + 6 + 4
