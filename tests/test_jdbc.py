"""JDBC connection options and table-name checks (no database is contacted)."""

from __future__ import annotations

import pytest

from farelake.sources.jdbc import JdbcSource, checked_table_name


def test_options_carry_url_driver_and_properties():
    # Made-up connection settings for the test.
    db = JdbcSource(url="jdbc:mysql://db.example/fares", driver="com.mysql.cj.jdbc.Driver", properties={"user": "u"})
    assert db.options() == {"url": "jdbc:mysql://db.example/fares", "user": "u", "driver": "com.mysql.cj.jdbc.Driver"}
    assert "driver" not in JdbcSource(url="jdbc:derby:x").options()


@pytest.mark.parametrize("name", ["flights", "fares.flights", "_tmp1"])
def test_plain_table_names_pass(name):
    assert checked_table_name(name) == name


@pytest.mark.parametrize("name", ["(SELECT * FROM flights)", "flights; DROP TABLE x", "a.b.c", "1flights", ""])
def test_other_table_names_are_rejected(name):
    with pytest.raises(ValueError):
        checked_table_name(name)
