"""Code lists read from stored web pages: countries, continents and states.

Each list is one table of the latest fetch of its page.  The addresses and
table positions are parameters; ``CodeListPages`` holds the ones this
warehouse's pages are stored under.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions import first_token
from starforge.sources.html_tables import page_table


@dataclass(frozen=True)
class CodeListPages:
    """Where each code list is stored: page address and table position."""

    countries_url: str = "https://codes.example.test/countries"
    countries_table: int = 1
    states_url: str = "https://lists.example.test/home/states"
    states_table: int = 0
    continents_url: str = "https://docs.example.test/continents"
    continents_table: int = 0


DEFAULT_PAGES = CodeListPages()


def country_codes(pages: DataFrame, sources: CodeListPages = DEFAULT_PAGES) -> DataFrame:
    """``(country, country_code)``: names and two-letter codes of countries.

    The code is the ``ISO CODES`` cell up to its first ``' / '``; the text
    ``NA`` is a code, never a missing value.
    """
    rows = page_table(
        pages,
        sources.countries_url,
        sources.countries_table,
        {"country": "COUNTRY", "iso_codes": "ISO CODES"},
    )
    return rows.select("country", first_token("iso_codes").alias("country_code"))


def continent_codes(pages: DataFrame, sources: CodeListPages = DEFAULT_PAGES) -> DataFrame:
    """``(continent_code, continent)``; ``NA`` is North America."""
    return page_table(
        pages,
        sources.continents_url,
        sources.continents_table,
        {"continent_code": "Code", "continent": "Continent name"},
    )


def home_states(pages: DataFrame, sources: CodeListPages = DEFAULT_PAGES) -> DataFrame:
    """``(state, state_code)``: the home country's states and two-letter codes."""
    return page_table(
        pages,
        sources.states_url,
        sources.states_table,
        {"state": "State", "state_code": "Alpha code"},
    )


def unique_lookup(df: DataFrame, key: str, value: str) -> DataFrame:
    """One ``value`` per ``key`` (the least, when a list repeats a key).

    Lookups joined onto other tables must not multiply their rows.
    """
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(value).alias(value))
