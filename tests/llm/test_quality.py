"""Quality measures against a plain count, and the verdict on hand-made documents."""

from __future__ import annotations

import random
import re
from collections import Counter

from adlens.llm.quality import BOILERPLATE, LINK_WORDS, assess


def plain_measures(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) for k in range(3)
               if windows[tuple(words[i:i + 3])] > 1}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_measures_equal_plain_counts(spark):
    rng = random.Random(5)
    pieces = ["the", "cat", "sat", "é|", "##", " ", "\n", "\t", "\r\n", "x.", "😀", "\xa0", ""]
    texts = [None, "", " ", "a", "a b", "a b c", "a b c a b c", "z " * 5000]
    texts += [" ".join(rng.choices(pieces, k=rng.randint(1, 80))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[-1]])), "doc_id long, text string")
    rows = {r.doc_id: r for r in assess(docs.selectExpr("*", "'x' as n_words")).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == \
            plain_measures(text), repr(text)
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
    assert assess(docs.limit(0)).count() == 0


def test_verdict(spark):
    prose = "\n".join(" ".join(f"w{i * k % 997}" for k in range(3, 12)) + "." for i in range(1, 21))
    # Made up for this test: decoration, a menu and boilerplate around or instead of prose.
    junk = "\n".join(f"word{i}### more{i}*** and{i}%%% so{i}&&&" for i in range(40))
    menu = "Home | News | Sport | About"
    notice = "Licensed under the Example License."
    rows = [(1, prose), (2, junk), (3, f"{menu}\n{prose}\n{notice}"), (4, f"{prose}\n{junk}\n{junk}")]
    found = {r.doc_id: r for r in assess(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[i].kept for i in (1, 2, 3, 4)] == [True, False, True, False]
    assert found[3].cleaned == prose


def plain_cleaned(text: str) -> str:
    """The line rules as a plain loop."""
    space = " \t\n\x0b\x0c\r"
    lines = []
    for line in text.split("\n"):
        if lines and not line.strip(space):
            lines[-1] += "\n" + line
        else:
            lines.append(line)
    words = [len(re.findall(r"[^\x20\x09-\x0D]+", line)) for line in lines]
    names = [" ".join(re.findall(r"[^\W\d_]+", line.lower()))
             if 1 <= n <= 5 and len(line) < 200 and not re.search(r"[.!?:;,…。！？][\"'”’»)\]]*$", line.rstrip(space)) else None
             for line, n in zip(lines, words)]
    often = Counter(filter(None, names))
    link = [name is not None and (often[name] >= 3 or bool(re.search(LINK_WORDS.replace(r"\pL", r"[^\W\d_]"), name)))
            for name in names]
    kept = []
    for i, (line, n) in enumerate(zip(lines, words)):
        marks = len(re.findall(r"[#*$%&|<>]", line)) + len(re.findall("!!+", line))
        sides = link[i] + any(link[max(i - 3, 0):i]) + any(link[i + 1:i + 4])
        failed = (marks > 0.3 * n or n > 40 and not re.search(r"[.,;:!?…#*%&'\"]", line)
                  or re.search(r"(\.\.\.|…)[\])]?$", line.rstrip(space)) or re.search(BOILERPLATE, line)
                  or names[i] is not None and sides >= 2)
        if not failed:
            kept.append(line)
    return "\n".join(kept)


def test_line_rules_equal_a_plain_loop(spark):
    rng = random.Random(8)
    lines = ["", " ", "\t", "Home", "Next page 1", "Weiter", "Apples", "Two eggs", "See also 1", "See also 2", "see also: (3)",
             "12", "13", "A sentence that goes on for a while, then ends.", "It breaks off ...", "So (it seems…)", "He left.",
             "word " * 41, "word " * 41 + ".", "Enable JavaScript", "a | b | c", "Stop!!", "A heading", "homely", "\r", "x" * 300]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 25))) for _ in range(400)]
    rows = assess(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in rows:
        plain = plain_cleaned(r.text)
        assert r.cleaned == plain, repr(r.text)
        assert r.kept == (not r.base_failed and len(plain) >= 0.5 * len(r.text))


def test_menus_go_and_lists_and_headings_stay(spark):
    # Made up for this test.
    one, two, three = (" ".join(f"{w}{i}" for i in range(60)) + ", and so on." for w in "xyz")
    menu = "\n".join(f"{link} {i}" for i in range(40) for link in ("Read more", "Next page", "Share"))
    article = (f"What to buy\n\n{one}\n\nFor the soup\n- two onions\n- salt\n- a little oil\n\n{two}\n"
               f"What to do next\n{three}")
    top = "Home\nNews\nSport\nContact\nLog in"
    texts = [menu, article, f"{top}\n\n{article}\n{top}", "\n".join(f"Kapitel {i}" for i in range(80))]
    found = {r.doc_id: r for r in assess(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [found[i].kept for i in range(4)] == [False, True, True, False]
    assert not found[0].base_failed and found[0].cleaned == ""
    assert found[1].cleaned == article and found[2].cleaned == article
