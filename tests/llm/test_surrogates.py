"""Surrogates are distinct, consistent and of the same kind. All personal data here is made up for the tests."""

import re

from moderato.llm import jobs, surrogates
from moderato.llm.common import read

KEY = b"test"


def test_permutation_is_one_to_one_and_moves_everything():
    values = [f"{i:02d}-{c}" for i in range(100) for c in "aeiouy"]
    found = [surrogates.permute(v, KEY) for v in values]
    assert sorted(found) == sorted(values)
    assert all(a != b for a, b in zip(values, found, strict=True))
    odd = lambda x: x[1] in "13579"
    values = [v for v in values if odd(v)]
    assert sorted(surrogates.permute(v, KEY, odd) for v in values) == sorted(values)


def test_kinds_keep_their_form():
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", surrogates.surrogate("phone", "+1 (743) 555-3824", KEY))
    card = surrogates.surrogate("card", "4539 5787 6362 1486", KEY)
    assert card[0] == "4" and surrogates._checksum(card) and card != "4539 5787 6362 1486"
    assert surrogates.surrogate("ip", "192.168.10.12", KEY).startswith("192.168.")
    given, family = surrogates.surrogate("name", "Мария Петрова", KEY).split()
    assert given in surrogates.GIVEN_NAMES[2] and given != "Мария" and family != "Петрова"
    assert surrogates.surrogate("name", "Anna Smith", KEY).split()[0] in surrogates.GIVEN_NAMES[0]


def replaced(text):
    out, at = [], 0
    for start, end, kind in surrogates.entities(text):
        out += [text[at:start], surrogates.surrogate(kind, text[start:end], KEY)]
        at = end
    return "".join([*out, text[at:]])


def test_persons_keep_one_surrogate_in_every_form():
    old = "Schmidt rief. Dr. Maria Schmidt, Anna Schmidt, Frau Schmidt, Frau Dr. M. Schmidt und Schmidts Hund; Maria ging."
    new = replaced(old)
    assert "Schmidt" not in new and "Maria ging" not in new
    family = new.split()[0]
    given = re.search(rf"Dr\. (\w+) {family}, (\w+) {family}, Frau {family}, Frau Dr\. \w\. {family} und {family}s Hund; (\w+) ging", new)
    assert given and given[1] == given[3] and {given[1], given[2]} <= set(surrogates.GIVEN_NAMES[0])
    assert replaced("Frau Schmidt") == f"Frau {family}"
    for text in ("Mr. Conan O'Brien", "Anna Maria von Weber-Klein, Weber", "Dr. Maria\nPohl", "Dr. Gisela Pohl. Gisela"):
        assert not set(re.findall(r"[A-Z]\w{3,}", text)) & set(re.findall(r"\w+", replaced(text))) - {"Maria", "Anna"}
    assert replaced("Herr Pohl\nGuten Tag").endswith("\nGuten Tag")


def test_texts(spark, odd, documents):
    rows = [(1, "Mail a.b@x.example or Herr Schneider, a.b@x.example."), (2, "a.b@x.example"), (3, None), (4, ""), (5, "none 12")]
    got = {r.doc_id: r for r in surrogates.pseudonymise(documents(rows), "k").collect()}
    assert [e.kind for e in got[1].entities] == ["email", "surname", "email"]
    parts = [got[1].text[e.start : e.end] for e in got[1].entities]
    assert parts[0] == parts[2] == got[2].text != "a.b@x.example"
    assert (got[3].text, got[4].text, got[5].text) == (None, "", "none 12")
    before = {r.doc_id: r.text or "" for r in read(spark, odd, "documents").collect()}
    after = jobs.surrogate_texts(spark, odd).collect()
    assert len(after) == read(spark, odd, "documents").count()
    pairs = set()
    for r in after:
        old = [m[m.lastgroup] for m in surrogates.ENTITY.finditer(before[r.doc_id])]
        new = [r.text[e.start : e.end] for e in r.entities or []]
        assert len(old) == len(new) and not set(old) & set(new)
        pairs |= {(a, b) for a, b in zip(old, new, strict=True)}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs}) > 20


def test_long_runs_and_clashing_surrogates(spark, documents):
    # addresses and runs of letters made up for the test
    hosts = " ".join(f"192.0.2.{i} 113.46.60.{i}" for i in range(1, 255))
    rows = [(1, "aB3" * 400_000), (2, "a.b-" * 300_000 + " _jo@mail.example"), (3, hosts)]
    out = {r.doc_id: r for r in surrogates.pseudonymise(documents(rows), "change this key for every release").collect()}
    assert out[1].text == rows[0][1]
    assert "jo@mail.example" not in out[2].text
    assert len(set(out[3].text.split())) == len(hosts.split())
