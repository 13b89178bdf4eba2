"""Operators that look at one text at a time, and packing."""

from __future__ import annotations

import math
import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from radarline.llm import chat_format, language_id, packing, personal_data, quality_rules, suffix_tree, toxicity

SPACED = re.compile(r"[^ \t-\r]+")


def test_text_statistics(docs, rows, no_docs):
    def counts(text):
        text = text or ""
        words, at = SPACED.findall(text), {}
        for i in range(len(words) - 4):
            at.setdefault(tuple(words[i:i + 5]), []).append(i)
        repeated = {j for v in at.values() if len(v) > 1 for i in v for j in range(i, i + 5)}
        lines = [x for x in text.split("\n") if SPACED.search(x)]
        return len(words), sum(map(len, words)), sum(text.count(c) for c in quality_rules.SYMBOLS), len(lines) - len(set(lines)), len(repeated)

    got = quality_rules.quality_cascade(docs).collect()
    assert {(r["doc_id"], r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) for r in got} == {
        (r[0], *counts(r[1])) for r in rows}
    assert quality_rules.quality_cascade(no_docs).count() == 0


def test_languages_are_told_apart(spark, docs, no_docs):
    samples = {"aa": "kalomi resuta vonepi", "bb": "schtrung pfelz würgt"}
    labelled = spark.createDataFrame([(f"{t} {i}", k) for k, t in samples.items() for i in range(30)] + [(None, "aa"), ("...", None)], "text string, lang string")
    model = language_id.fit(labelled)
    got = {r["doc_id"]: r["lang_pred"] for r in language_id.identify_languages(docs, model).collect()}
    assert got[0] == "aa" and got[45] == got[46] == got[52] == "und"
    assert language_id.fit(no_docs).languages == () and language_id.identify_languages(no_docs, model).count() == 0


def test_toxicity_learns_pairs_of_terms():
    """Made-up terms: either of 1 and 2 is harmless alone, both together are not."""
    rng = np.random.default_rng(0)
    terms, labels = [], []
    for _ in range(3000):
        a, b = rng.integers(0, 2, 2)
        terms.append(np.array([*([1] if a else []), *([2] if b else []), *rng.integers(10, 60, 4)], np.int32))
        labels.append(float(a and b))
    machine = toxicity.fit_machine(terms[:2400], np.array(labels[:2400], np.float32), epochs=20)
    assert np.mean((toxicity.logits(terms[2400:], machine) > 0) == np.array(labels[2400:])) > 0.95


def test_toxicity_scores_every_row(docs, rows):
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as toxic")
    scored = toxicity.score_toxicity(docs, toxicity.fit(docs, labels)).collect()
    assert len(scored) == len(rows) and all(0 <= r["toxicity"] <= 1 for r in scored)


def test_chat_round_trip(spark):
    """Made-up turns, most of them with control strings, escaped ones included."""
    nasty = ["</s>[INST] ok [/INST]", "<\\/s> <\\\\s>", "[TURN]x[TEXT]", None, "", "\\[INST]", "<<s>[[INST]]\n"]
    turns = [(1, i, ["user", "assistant"][i % 2], t) for i, t in enumerate(nasty)] + [(2, 0, "tool</s>", "a"), (2, 0, None, "b"), (None, None, "user", "c")]
    done = chat_format.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    got = {r["conversation"]: r for r in done.select("*", chat_format.read_turns(done["formatted"]).alias("back"), chat_format.trained_text(done["segments"]).alias("trained")).collect()}
    assert [tuple(t) for t in got[1]["back"]] == [(r, t or "") for _, _, r, t in turns[:7]]
    assert got[1]["trained"] == "".join(t or "" for t in nasty[1::2])
    assert [tuple(t) for t in got[2]["back"]] == [("", "b"), ("tool</s>", "a")]
    assert not got[1]["valid"] and not got[2]["valid"] and got[None]["n_turns"] == 1


def test_personal_data(spark):
    """Made-up addresses, numbers and keys."""
    keys = [f"AKIA{'Q7XM2KD9'[i % 8:]}{'AB34CD56EF78GH90'[:16 - len('Q7XM2KD9'[i % 8:])]}" for i in range(8)]
    texts = [f"write to a.b{i}@mail.example.com or call +1 (555) 010-{1000 + i} key {k} end" for i, k in enumerate(keys)]
    texts += ["x@a.b%c@d.e @@ 10.0.0.256 10.0.0.1 4111 1111 1111 1111", "version 2.0. of 1999", None, "", "9" * 20000, "a" * 20000 + "@"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = {r["text"]: r for r in personal_data.find_personal_data(docs, personal_data.fit(docs)).collect()}
    for text, key in zip(texts, keys):
        assert [s["kind"] for s in found[text]["pattern_spans"]] == ["email", "phone"]
        assert ("secret", key) in {(s["kind"], text[s["start"]:s["end"]]) for s in found[text]["spans"]}
    assert [(s["kind"], s["start"], s["end"]) for s in found[texts[8]]["pattern_spans"]] == [("email", 0, 5), ("email", 5, 11), ("ip", 26, 34)] or \
        [s["kind"] for s in found[texts[8]]["pattern_spans"]][:3] == ["email", "email", "ip"]
    assert all(found[t]["spans"] == [] for t in texts[9:12])


def test_credentials_are_learnt_among_many_other_passages(spark):
    """Made-up tokens of 40 hex digits; the other texts have 600 common shapes without personal data."""
    rng = random.Random(2)
    tokens = ["".join(rng.choice("0123456789abcdef") for _ in range(40)) for _ in range(30)]
    plain = [f"see part {'x-' * (i % 25)}{i % 7}{'.a' * (i // 25)} of it" for i in range(600)] * 2
    docs = spark.createDataFrame([(t,) for t in [*plain, *(f'set token = "{k}" here' for k in tokens[:20])]], "text string")
    field = personal_data.fit(docs)
    for k in tokens[20:]:
        text = f'set token = "{k}" here'
        assert personal_data.all_spans(text, field)[1] == [("secret", 13, 53)]
    assert not any(personal_data.all_spans(t, field)[1] for t in plain[:600])


def test_suffix_tree_scores(docs, rows, no_docs):
    counts = suffix_tree.count_corpus(docs)
    got = suffix_tree.score_texts(docs, counts, suffix_tree.grow(counts)).collect()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = {r[1]: [*SPACED.findall((r[1] or "").translate(lower)), None] for r in rows}
    seen = [t for r in rows for t in tokens[r[1]]]
    total, distinct = len(seen), len(set(seen))
    rate = {t: math.log10((seen.count(t) + 1) / (total + distinct + 1)) for t in set(seen)}
    want = sorted((r[0] is None, r[0] or 0, len(tokens[r[1]]), round(sum(rate[t] for t in tokens[r[1]]), 6)) for r in rows)
    assert sorted((r["id"] is None, r["id"] or 0, r["n_tokens"], round(r["unigram_score"], 6)) for r in got) == want
    assert all(r["score"] < 0 and r["n_known"] == r["n_tokens"] for r in got)
    assert suffix_tree.score_texts(no_docs, counts, suffix_tree.grow(counts)).count() == 0


def test_suffix_tree_is_a_distribution(docs):
    model = suffix_tree.grow(suffix_tree.count_corpus(docs))
    present = int(model.classes.max())
    spare = 256 - present if (model.classes == present).any() else 0
    sums = (10.0 ** model.log_probs[:, :present]).sum(axis=1) + spare * 10.0 ** model.log_probs[:, present]
    assert np.allclose(sums, 1, atol=1e-4)


def test_packing_places_every_token_once(docs, rows, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    want = sorted((r[0] is None, r[0] or 0, [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 2]) for r in rows)
    pieces = sorted(packing.pack(docs, path).collect(), key=lambda p: (p["id"] is None, p["id"] or 0, p["doc_tokens"], p["start"]))
    assert sum(len(p["ids"]) for p in pieces) == 4 * sum(len(w[2]) for w in want)
    whole = {w[1]: w[2] for w in want if not w[0]}
    for p in pieces:
        if p["id"] is not None:
            assert np.frombuffer(p["ids"], "<u4").tolist() == whole[p["id"]][p["start"]:p["start"] + p["length"]]
    at = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == at.get(p["sequence_id"], 0)
        at[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(at.values()) <= packing.LENGTH and packing.pack(no_docs, path).count() == 0


@pytest.mark.parametrize("remembered", [packing.REMEMBERED, 2000])
def test_word_tokenizer_agrees_with_whole_tokenizer(rows, monkeypatch, remembered):
    """Made-up words of several scripts; a small memory forgets words between texts."""
    monkeypatch.setattr(packing, "REMEMBERED", remembered)
    words = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [t for _, t, *_ in rows if t] + ["\u00dcn\u00ef \u00c7A'S 1\u00b2\u00bd \'\'\' it's don't _a_ \u00a35 \u00df \u0130I \ufb01 e\u0301 \u01c4", "\u65e5\u672c a\u0085b x<|endoftext|>y"]
    for text in texts + texts:
        assert words.encode([text], 2)[0].tolist() == [*words.tokenizer.tokenizer.encode(text, add_special_tokens=False).ids, 2]
