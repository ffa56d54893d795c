"""The file readers: every input table survives a write to its original
file format and a read back, exactly."""

from __future__ import annotations

import json
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from huella.sources import files
from huella.sources.inputs import read_table


def _write_csv(df, folder, header_names=None, bom=False):
    """Write ``df`` as one CSV file with a header; returns the file's path."""
    out = df
    if header_names:
        out = df.select(*[F.col(c).alias(header_names.get(c, c)) for c in df.columns])
    if bom:
        first = out.columns[0]
        out = out.withColumnRenamed(first, "﻿" + first)
    (out.coalesce(1).write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(folder))
    return folder


def _rows(df):
    # CSV spells an empty text and a missing one the same way: both read as null.
    return Counter(tuple(None if v == "" else v for v in r) for r in df.collect())


def _same(a, b):
    return _rows(a) == _rows(b)


def test_csv_tables_round_trip(spark, smallest):
    root = tempfile.mkdtemp(prefix="run-")
    edgar = read_table(spark, smallest, "edgar_monthly")
    cw = read_table(spark, smallest, "cw_annual")
    fao = read_table(spark, smallest, "fao_emissions")
    units = read_table(spark, smallest, "unit_crosswalk")
    sectors = read_table(spark, smallest, "sector_crosswalk")
    back = {v: k for k, v in files.FAOSTAT_HEADERS.items()}
    assert _same(files.read_edgar_csv(spark, _write_csv(edgar, f"{root}/edgar")), edgar)
    assert _same(files.read_climate_watch_csv(spark, _write_csv(cw, f"{root}/cw")), cw)
    assert _same(files.read_faostat_csv(
        spark, _write_csv(fao, f"{root}/fao", back, bom=True)), fao)
    assert _same(files.read_unit_crosswalk_csv(spark, _write_csv(units, f"{root}/units")), units)
    assert _same(files.read_sector_crosswalk_csv(
        spark, _write_csv(sectors, f"{root}/sectors")), sectors)


def test_sector_crosswalk_is_numbered_in_file_order(spark, smallest):
    root = tempfile.mkdtemp(prefix="run-")
    sectors = read_table(spark, smallest, "sector_crosswalk").orderBy("map_order")
    path = _write_csv(sectors.drop("map_order"), f"{root}/sectors")
    got = files.read_sector_crosswalk_csv(spark, path).orderBy("map_order")
    want = sectors.select(*[c for c in sectors.columns if c != "map_order"])
    def blank_as_null(row):
        return tuple(None if v == "" else v for v in row)
    assert ([blank_as_null(r)[:-1] for r in got.collect()]
            == [blank_as_null(r) for r in want.collect()])
    assert [r.map_order for r in got.collect()] == list(range(1, sectors.count() + 1))


def test_climate_trace_tree_reads_matching_files_of_one_delivery(spark, smallest):
    root = tempfile.mkdtemp(prefix="run-")
    ct = read_table(spark, smallest, "ct_source_emissions")
    last = ct.agg(F.max("load_no")).first()[0]
    delivery = ct.filter(F.col("load_no") == last)
    for gas, part in (("co2", delivery.filter(F.lower("gas").contains("co2"))),
                      ("other", delivery.filter(~F.lower("gas").contains("co2")))):
        folder = _write_csv(part.drop("load_no"), f"{root}/{gas}/power")
        for name in os.listdir(folder):
            if name.endswith(".csv"):
                os.rename(os.path.join(folder, name),
                          os.path.join(folder, "electricity_emissions_sources_v5_6_0.csv"))
    # a file of another version is not part of the delivery
    _write_csv(delivery.limit(3).drop("load_no"), f"{root}/co2/old")
    got = files.read_climate_trace_csv(spark, root, last, multi_line=True)
    assert _same(got, delivery)


def test_geojson_features_round_trip(spark, smallest):
    gadm = read_table(spark, smallest, "gadm_features")
    features = []
    for r in gadm.collect():
        coords = json.loads(r.coordinates) if r.coordinates is not None else None
        props = {"GID_3": r.gid_3, "NAME_1": r.name_1, "NAME_2": r.name_2, "NAME_3": r.name_3}
        if r.type_3 is not None:
            props["TYPE_3"] = r.type_3
        features.append({"type": "Feature", "properties": props,
                         "geometry": {"type": r.geometry_type, "coordinates": coords}})
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "gadm41_PER_3.json")
    with open(path, "w", encoding="utf-8") as fh:
        json.dump({"type": "FeatureCollection", "features": features}, fh, indent=2)
    got = files.read_geojson(spark, path)
    assert got.count() == gadm.count()

    def canonical(df):
        return Counter(
            (r.gid_3, r.name_1, r.name_2, r.name_3, r.type_3, r.geometry_type,
             json.dumps(json.loads(r.coordinates)) if r.coordinates is not None else None)
            for r in df.collect())
    assert canonical(got) == canonical(gadm)


def test_convert_inputs_writes_tables_the_jobs_read(spark, smallest):
    from huella import jobs
    root = tempfile.mkdtemp(prefix="run-")
    ct = read_table(spark, smallest, "ct_source_emissions")
    first, last = ct.agg(F.min("load_no"), F.max("load_no")).first()
    deliveries = {}
    for n in (first, last):
        folder = _write_csv(ct.filter(F.col("load_no") == n).drop("load_no"), f"{root}/ct{n}/co2")
        for name in os.listdir(folder):
            if name.endswith(".csv"):
                os.rename(os.path.join(folder, name),
                          os.path.join(folder, "manufacturing_emissions_sources_v5_7_0.csv"))
        deliveries[n] = f"{root}/ct{n}"
    back = {v: k for k, v in files.FAOSTAT_HEADERS.items()}
    gadm_path = os.path.join(root, "gadm.json")
    features = [{"type": "Feature",
                 "properties": {"GID_3": r.gid_3, "NAME_1": r.name_1, "NAME_2": r.name_2,
                                "NAME_3": r.name_3, "TYPE_3": r.type_3},
                 "geometry": {"type": r.geometry_type,
                              "coordinates": json.loads(r.coordinates) if r.coordinates else None}}
                for r in read_table(spark, smallest, "gadm_features").collect()]
    with open(gadm_path, "w", encoding="utf-8") as fh:
        json.dump({"type": "FeatureCollection", "features": features}, fh)
    out = os.path.join(root, "inputs")
    files.convert_inputs(
        spark, out, climate_trace=deliveries,
        edgar=_write_csv(read_table(spark, smallest, "edgar_monthly"), f"{root}/edgar"),
        climate_watch=_write_csv(read_table(spark, smallest, "cw_annual"), f"{root}/cw"),
        faostat=_write_csv(read_table(spark, smallest, "fao_emissions"), f"{root}/fao", back,
                           bom=True),
        gadm=gadm_path,
        sector_crosswalk=_write_csv(read_table(spark, smallest, "sector_crosswalk"),
                                    f"{root}/sectors"),
        unit_crosswalk=_write_csv(read_table(spark, smallest, "unit_crosswalk"), f"{root}/units"))
    got = {r.table_name: r.filas for r in jobs.table_counts(spark, out).collect()}
    want = {r.table_name: r.filas for r in jobs.table_counts(spark, smallest).collect()}
    want["ct_source_emissions"] = ct.filter(F.col("load_no").isin(first, last)).count()
    assert got == want
    assert jobs.top_emitters(spark, out).count() > 0
