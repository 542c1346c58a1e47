"""Tests for the filings job and for matching filing lines to tickers. All filers and tax IDs are synthetic."""

import csv
from datetime import date

import pytest
from tests.builders import make_zip_archive, make_df, moment, collect_sorted_rows
from tickerloom.operators import filers
from tickerloom.operators.run_state import (
    find_invalid_records,
    item_states,
    latest_records,
)
from tickerloom.sources.csv_files import read_data_sets
from tickerloom.sources.tables import read_table

AS_OF = date(2024, 6, 17)

LINES = [
    ("DRE_con", 2020, " 11\xa0", "ALFA", "000101", "first"),
    ("DRE_con", 2020, " 11\xa0", "ALFA", "000101", "first"),
    ("DRE_con", 2021, "99", "ALFA", "000101", "same name"),
    ("DRE_con", 2021, None, "AÇÚCAR\t", "n/d", "by name"),
    ("DRE_con", 2021, "", "GAMA NOVA", " 000303", "by code"),
    ("DVA_con", 2021, "99", "ALFA", None, "other kind"),
]
ISSUERS = [
    ("ALFA3.SA", "11", "ALFA", 101),
    ("ALFA4.SA", "\t11", "alfa", None),
    ("ACUC3.SA", "01", "AÇÚCAR", 303),
    ("GAMA3.SA", " ", "GAMA", 303),
    ("NADA3.SA", None, None, 0),
]
EXPECTED_DELIVERED_ROWS = [
    ("ACUC3.SA", "name", "by name"),
    ("ALFA3.SA", "name", "other kind"),
    ("ALFA3.SA", "tax_id", "first"),
    ("ALFA3.SA", "tax_id", "first"),
    ("ALFA4.SA", "tax_id", "first"),
    ("ALFA4.SA", "tax_id", "first"),
    ("GAMA3.SA", "code", "by code"),
]


def make_yearly_archive_row(year, account_description):
    content = (
        make_zip_archive(
            (
                f"itr_cia_aberta_DRE_con_{year}.csv",
                f"CNPJ_CIA;DS_CONTA\n11;{account_description}\n",
            )
        )
        if account_description
        else b"not a ZIP"
    )
    return "in", f"itr_cia_aberta_{year}.zip", moment(0), content


def test_identity_resolution_links_filers_through_lines_without_tax_id(spark):
    lines = [
        ("2", "OLD", None),
        (None, "OLD", "007"),
        ("1", "NEW", "7"),
        ("1", "NEW", "7"),
        ("7", "2", None),
        (None, "LONE", None),
        (None,),
    ]
    identities_df = filers.resolve_filer_identities(
        make_df(spark, "cnpj_cia string, denom_cia string, cd_cvm string", lines)
    )
    assert collect_sorted_rows(identities_df) == [
        ("1", "1", 2, 4),
        ("2", "1", 2, 4),
        ("7", "7", 1, 1),
    ]
