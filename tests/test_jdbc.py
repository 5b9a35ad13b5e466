from listwash.sources.jdbc import jdbc_options


def test_options_carry_url_table_and_properties():
    # Made-up connection details; nothing connects in this test.
    opts = jdbc_options("jdbc:postgresql://db.invalid/crm", "public.customers", {"user": "reader", "driver": "org.postgresql.Driver"})
    assert opts == {
        "url": "jdbc:postgresql://db.invalid/crm",
        "dbtable": "public.customers",
        "user": "reader",
        "driver": "org.postgresql.Driver",
    }
