"""Laws over the small test tables: line accounting of loads and the shape of the core plans."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from bomwise.operators import loads as L
from bomwise.plans import settings, shortage_jobs
from bomwise.sources import read_stored, read_upload


def _header_lines(df, key, header):
    from bomwise.functions import norm_key
    return df.filter(norm_key(key) == header).count()


def test_product_load_accounts_for_every_line(spark, small_dir):
    lines = read_upload(spark, small_dir, "product_upload")
    accepted, rejected = L.load_products(lines, read_stored(spark, small_dir, "product_master"),
                                         read_stored(spark, small_dir, "plant_site"), settings.RUN_DATE)
    assert accepted.count() + rejected.count() == lines.count()


def test_bom_load_accounts_for_every_line(spark, small_dir):
    lines = read_upload(spark, small_dir, "bom_upload")
    accepted, rejected = L.load_bom(lines, read_stored(spark, small_dir, "bom_master"),
                                    read_stored(spark, small_dir, "product_master"), settings.RUN_DATE)
    headers = _header_lines(lines, "parent_pn", "PARENT_PN")
    assert accepted.count() + rejected.count() + headers == lines.count()


def test_r2_total_shortage_equals_site_shortages(spark, small_dir):
    r2 = shortage_jobs.component_shortage_report(spark, small_dir)
    sites = shortage_jobs.component_site_shortage(spark, small_dir)
    assert r2.agg(F.sum("total_shortage")).first()[0] == sites.agg(F.sum("shortage_qty")).first()[0]


BAD = re.compile(r"NestedLoopJoin|CartesianProduct|BatchEvalPython|ArrowEvalPython|PythonUDF")


@pytest.mark.parametrize("job", [shortage_jobs.component_site_shortage, shortage_jobs.product_shortage_report,
                                 shortage_jobs.component_shortage_report, shortage_jobs.producible_report,
                                 ])
def test_core_plans_stay_in_the_jvm_without_nested_loops(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert not BAD.search(plan)
