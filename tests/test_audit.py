"""Catalogue audit counts on made-up dirty tables."""

from ludex.plans.loads import audit_table


def test_audit_counts_each_kind_of_violation(spark, db_small):
    # Made-up rows: a duplicated key, a NULL key, an orphan parent, a bad label and a long name.
    genre = spark.createDataFrame(
        [(1, "Root", None), (2, "Child", 1), (2, "Twin", 1), (None, "NoKey", 1), (3, "Orphan", 99), (4, "x" * 61, None)],
        "genre_id bigint, name string, parent_genre_id bigint",
    )
    row = audit_table(db_small.replace(genre=genre), "genre").first()
    assert (row.row_count, row.key_violations, row.reference_violations, row.rule_violations) == (6, 3, 1, 2)

    listing = spark.createDataFrame(
        [(1, 10, 1, None, None, None, None), (2, 10, 1, None, None, None, None), (2, 11, 1, None, None, None, None),
         (3, 12, 2, None, None, None, None)],
        "listing_id bigint, game_id bigint, platform_id bigint, price_usd decimal(6,2), is_exclusive boolean, "
        "subscription_included boolean, platform_release_date date",
    )
    row = audit_table(db_small.replace(listing=listing), "listing").first()
    # Rows 1-2 share a pair, rows 2-3 share an id: three rows counted once each.
    assert row.key_violations == 3


def test_stored_tables_are_clean(spark, db_small):
    for table in ("developer", "game", "game_genre", "listing", "dlc"):
        row = audit_table(db_small, table).first()
        assert (row.key_violations, row.reference_violations, row.rule_violations) == (0, 0, 0), table


def test_rows_with_several_faults_count_once(spark, db_small):
    listing = spark.createDataFrame(
        [(1, 1, 1), (1, 2, 2), (2, 1, 1), (3, None, 1), (4, -5, -5), (5, -5, 1), (None, 3, 3), (6, 3, 4)],
        "listing_id long, game_id long, platform_id long",
    )
    rows = db_small.listing.limit(0).unionByName(listing, allowMissingColumns=True)
    row = audit_table(db_small.replace(listing=rows), "listing").first()
    assert (row["row_count"], row["key_violations"], row["reference_violations"]) == (8, 5, 2)


def test_texts_are_not_shuffled(spark, db_small, capsys):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        audit_table(db_small, "game").explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    steps = capsys.readouterr().out.split("\n\n")
    exchanged = [step for step in steps if ") Exchange" in step.split("\n")[0]]
    assert exchanged and not any("title" in step or "esrb_rating" in step for step in exchanged)
