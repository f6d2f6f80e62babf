"""JDBC source options. No database is started in the tests, so only the
options that Spark receives are checked here."""

from __future__ import annotations

from feedwork.sources.jdbc import jdbc_options, subquery


def test_options_carry_no_default_credentials():
    opts = jdbc_options("jdbc:mysql://db.example.invalid/oms", subquery("SELECT id, source_id FROM orders"))
    assert opts["dbtable"] == "(SELECT id, source_id FROM orders) src"
    assert "user" not in opts and "password" not in opts
    assert opts["fetchsize"] == "10000"


def test_options_pass_credentials_and_driver():
    # made-up credentials for the test
    opts = jdbc_options("jdbc:x:y", "orders", user="reader", password="not-a-real-secret", driver="x.Driver")
    assert (opts["user"], opts["password"], opts["driver"]) == ("reader", "not-a-real-secret", "x.Driver")
