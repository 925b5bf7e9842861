"""Fill-in-the-middle forms: cuts equal plain slicing, and every text comes back."""

import hashlib
import random

import pytest

from pitwall.llm.infill import BoundarySet, _Array, _Bitmap, _Runs, draws, fill_in_middle, restored_text
from pitwall.llm.queries import document_infills

rnd = random.Random(3)
MIXED = "".join(rnd.choice("aéЖ漢😀 \n") for _ in range(60_000))
TEXTS = ["", "a", "é", "plain words here", "naïve Übergröße 漢字 😀\r\n", "has <P> inside", "<S", "x<S", "<M" * 9, MIXED, "é" * 70_000, "b" * 200_000]


def _places(text, unit):
    """Byte positions of all boundaries, by walking over the characters."""
    if unit == "character":
        starts = range(len(text))
    elif unit == "line":
        starts = [i for i in range(len(text)) if i == 0 or text[i - 1] == "\n"] + [len(text)] * text.endswith("\n")
    else:
        space = " \t\n\v\f\r"
        starts = [i for i in range(len(text)) if i == 0 or text[i] in space and text[i - 1] not in space]
    return sorted({len(text[:i].encode()) for i in starts} | {0, len(text.encode())}) if len(text) < 100 else None


@pytest.mark.parametrize("unit", ["character", "word", "line"])
def test_boundaries_of_short_texts(unit):
    for text in [*TEXTS, "two  words\nand\n\n lines\n"]:
        places = _places(text, unit)
        if places is not None:
            bounds = BoundarySet(text.encode(), unit)
            assert [bounds.select(i) for i in range(len(bounds))] == places, (text, unit)


def test_every_kind_of_container_finds_its_positions():
    sparse = "\n".join("w" * 900 for _ in range(300))
    for text, unit, kind in [(MIXED, "character", _Bitmap), ("b" * 200_000, "character", _Runs), (sparse, "line", _Array)]:
        data = text.encode()
        bounds = BoundarySet(data, unit)
        assert any(isinstance(part, kind) for part in bounds.parts)
        units = len(bounds) - 1
        for rank in [0, 1, units // 3, units // 2, units - 1, units, *rnd.choices(range(units), k=300)]:
            before = data[: bounds.select(rank)].decode()
            expected = len(before) if unit == "character" else before.count("\n") + (rank == units)
            assert expected == rank


def _by_slicing(text, key):
    one, other, keep, order = (int(hashlib.sha256(f"1:{key}".encode()).hexdigest()[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or keep % 100 >= 90 or any(m in text for m in ("<P>", "<S>", "<M>")):
        return text, "plain", None, None
    a, b = sorted((one % (len(text) + 1), other % (len(text) + 1)))
    if order % 100 < 20:
        return f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}", "spm", a, b - a
    return f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}", "psm", a, b - a


def test_forms_equal_slicing_and_restore_the_text(spark):
    rows = [(i * len(TEXTS) + j, t, "x") for i in range(12) for j, t in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, "doc_id long, text string, form string")
    found = {r.doc_id: r for r in fill_in_middle(df).withColumn("back", restored_text()).collect()}
    assert len(found) == len(rows) and {r.form for r in found.values()} == {"plain", "psm", "spm"}
    for key, text, _ in rows:
        r = found[key]
        assert (r.infill, r.form, r.prefix_units, r.middle_units) == _by_slicing(text, key)
        assert r.back == text and r.units == len(text)


def test_odd_rows(spark, tmp_path):
    rows = [(None, "some text"), (1, None), (1, None), (2, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = fill_in_middle(df, plain=0).withColumn("back", restored_text()).collect()
    assert sorted((r.text or "", r.back, r.units) for r in found) == [("", "", 0)] * 3 + [("some text", "some text", 9)]
    assert fill_in_middle(df.limit(0)).collect() == [] and draws(None, 1) == draws(None, 1)
    df.write.parquet(f"{tmp_path}/documents.parquet")
    assert all(r.output_sha256 and r.restored_sha256 for r in document_infills(spark, str(tmp_path)).collect())
