"""Token counts and alignments against the tokenizers' own results. All texts are made up for the tests."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from driftway.llm.token_alignment import aligned_tokens, common_ends, overlaps
from driftway.llm.token_counts import longest_prefix, token_counts, tokens_of_prefix
from tests.llm.data import documents


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return [os.path.join(folder, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def odd_texts(n=150):
    r = random.Random(4)
    parts = ["the", " theory", "Ünïté", "  ", "\n\n", "\t", "12345", "漢字 カナ", "①", "  x", "　 y", "<s>", "<|endoftext|>", " don't", "\r\n", "ﬁ", "é", " é é", "𝒳 𝒳", "\x01", "aaaaaaaaaaaaa", "://"]
    texts = ["".join(r.choice(parts) for _ in range(r.randint(1, 12))) for _ in range(n)]
    return [None, "", " ", "   ", "a", "x" * 3000, "▁", "a ▁ b", "word " * 3000, *texts, texts[0]]


def test_counts_of_every_prefix(spark, files):
    texts = odd_texts()
    docs = documents(spark, [(i % 150, t) for i, t in enumerate(texts)]).repartition(3)
    model = SentencePieceProcessor(model_file=files[1])
    rows = token_counts(docs, files[1], limit=9, every_prefix=True)
    rows = rows.withColumns({"longest": longest_prefix(9), "of_five": tokens_of_prefix(F.lit(5))}).collect()
    want = defaultdict(list)
    for i, t in enumerate(texts):
        t = t or ""
        short = t[:400]
        counts = [len(model.encode(short[:j])) for j in range(1, len(short) + 1)]
        want[i % 150].append((len(t.encode()), len(model.encode(t)), counts))
    got = defaultdict(list)
    for r in rows:
        got[r["doc_id"]].append((r["n_bytes"], r["n_tokens"], r["counts"][:400]))
        assert r["over_limit"] == (r["n_tokens"] > 9)
        assert r["fits"] == r["longest"] == max((i for i, n in enumerate(r["counts"], 1) if n <= 9), default=0)
        assert r["of_five"] == ([0, *r["counts"]][:6])[-1]
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items()}


def test_common_ends_and_overlaps():
    r = random.Random(1)
    for _ in range(300):
        a, b, firsts, at = [], [], ([0], [0]), 0
        for _ in range(r.randint(0, 12)):
            n = r.randint(1, 60)
            for own, first in zip((a, b), firsts):
                own += [at + x for x in sorted({*r.sample(range(1, n + 1), r.randint(1, r.choice([min(n, 3), n]))), n})]
                first.append(len(own))
            at += n
        in_a, in_b = common_ends(*(np.array(x, np.int64) for x in (a, b, *firsts)))
        assert list(zip(in_a, in_b)) == [(i, b.index(x)) for i, x in enumerate(a) if x in b]
        first, partners = overlaps(np.array(a, np.int64), np.array(b, np.int64), in_a, in_b)
        spans = [list(zip([0, *x], x)) for x in (a, b)]
        for (s, e), low, n in zip(spans[0], first, partners, strict=True):
            assert [*range(low, low + n)] == [j for j, (t, f) in enumerate(spans[1]) if max(s, t) < min(e, f)]


def plain_alignment(texts, files):
    """Groups and links of each text, byte by byte, from whole texts encoded at once."""
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    out = []
    for t in texts:
        spans, text = [], " " + (t or "")
        ids = a.encode(text, add_special_tokens=False)
        starts = [len(text[:s].encode()) for s, _ in ids.offsets]
        pieces = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b.encode(t or ""), b.encode(t or "", out_type=str))]
        if not t or b"".join(pieces) != text.encode():
            out.append(None)
            continue
        signs = {i: s for s, i in a.get_vocab().items()}
        ends = []
        for sizes in ([len(signs[i]) for i in ids.ids], [len(p) for p in pieces]):
            ends.append([sum(sizes[:i + 1]) for i in range(len(sizes))] if len(sizes) < 500 else None)
        if None in ends:
            out.append("long")
            continue
        assert len(starts) == len(ends[0])
        groups, both = [], set(ends[0]) & set(ends[1])
        low = 0
        for end in sorted(both):
            groups.append("|".join(",".join(str(i) for i, e in zip(own, of) if low < e <= end) for own, of in ((ids.ids, ends[0]), (b.encode(t), ends[1]))))
            low = end
        for own, of in ((ids.ids, ends[0]), (b.encode(t), ends[1])):
            spans.append(list(zip(own, [0, *of], of)))
        links = [(x, y) for x, s, e in spans[0] for y, u, v in spans[1] if max(s, u) < min(e, v)]
        out.append((len(ids.ids), len(pieces), ";".join(groups), links))
    return out


def test_alignment_equals_a_plain_one(spark, files):
    texts = [t for t in odd_texts() if len(t or "") < 2000]
    rows = aligned_tokens(documents(spark, list(enumerate(texts))).repartition(3), *files).collect()
    plain = plain_alignment(texts, files)
    count = Counter(link for p in plain if p for link in set(p[3]))
    highest = defaultdict(int)
    for (x, _), n in count.items():
        highest[x] = max(highest[x], n)
    assert len(rows) == len(texts)
    for r in rows:
        p = plain[r["doc_id"]]
        if p is None:
            assert tuple(r)[1:] == (0, 0, 0, 0, 0, 0, "")
            continue
        n_a, n_b, groups, links = p
        assert (r["n_a"], r["n_b"], r["n_groups"], r["n_links"]) == (n_a, n_b, groups.count(";") + 1, len(links)), texts[r["doc_id"]]
        assert r["groups_sha256"] == hashlib.sha256(groups.encode()).hexdigest()
        assert r["n_best"] == sum(count[x] == highest[x[0]] for x in links)
        assert r["count_sum"] == sum(count[x] for x in links)


def test_a_single_space_at_the_end_has_tokens(spark, files):
    texts = ["the theory ", "the theory", "é ", "a\n "]
    got = {r["doc_id"]: r for r in aligned_tokens(documents(spark, list(enumerate(texts))), *files).collect()}
    for i, (n_a, n_b, groups, links) in enumerate(plain_alignment(texts, files)):
        assert (got[i]["n_a"], got[i]["n_b"], got[i]["n_links"]) == (n_a, n_b, len(links)), texts[i]
        assert got[i]["groups_sha256"] == hashlib.sha256(groups.encode()).hexdigest()


def test_empty_table(spark, files):
    empty = documents(spark, [])
    assert token_counts(empty, files[1]).count() == aligned_tokens(empty, *files).count() == 0
