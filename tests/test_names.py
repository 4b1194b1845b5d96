"""The folded name key: case and accents ignored, spaces kept."""

from ludex.functions.names import fold_key, fold_text

# Made-up names exercising case, accents, ligatures and trailing spaces.
SAMPLES = ["Puzzle", "puzzle", "Puzzle ", "PÚZZLE", "Øre", "øre", "Straße", "STRASSE", "ﬁne", "İstanbul", "ΣΑΣ", "Café", None, ""]


def test_column_matches_python(spark):
    df = spark.createDataFrame([(s,) for s in SAMPLES], "s string")
    for row in df.select("s", fold_key("s").alias("k")).collect():
        assert row.k == (None if row.s is None else fold_text(row.s))


def test_spaces_and_stroke_letters_count():
    assert fold_text("Puzzle") == fold_text("PÚZZLE")
    assert fold_text("Puzzle") != fold_text("Puzzle ")
    assert fold_text("Øre") != fold_text("Ore")
    assert fold_text("Straße") == fold_text("STRASSE")
