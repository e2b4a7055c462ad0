"""The command-line jobs, end to end, in a child process (the jobs build
their own session with cluster settings)."""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap
from pathlib import Path

from tests.conftest import data_dir

ROOT = Path(__file__).resolve().parent.parent


def test_jobs_run_end_to_end(workdir):
    raw = os.path.join(data_dir("sf0.001"), "arrivals_raw.parquet")
    periods = os.path.join(data_dir("sf0.001"), "valued_periods.parquet")
    lines = os.path.join(data_dir("sf0.001"), "arrival_lines.parquet")
    out = workdir
    periods_csv = os.path.join(out, "periods.csv")
    with open(periods_csv, "w", encoding="utf-8") as fh:
        # Made-up valued periods in the CSV layout of the source files.
        fh.write('VALOR,VIGENCIADESDE,VIGENCIAHASTA\n"5,234.50",2024-01-01,2024-01-31\n4000,2024-02-01,\nN/D,01/03/2024,\n')
    csv_folder = os.path.join(out, "csv")
    os.makedirs(csv_folder)
    with open(os.path.join(csv_folder, "report.csv"), "w", encoding="utf-8") as fh:
        # Made-up report rows in the source file layout.
        fh.write('Año,Mes,Nacionalidad,Código Iso 3166,Femenino,Masculino,Total,Latitud - Longitud\n')
        fh.write('2024,Enero,Omega,009,"3,000","4,000","7,000","1.5, 2.5"\n2024,Enero,Sigma,010,1,1,2,\n')
    script = textwrap.dedent(
        f"""
        import sys
        sys.path.insert(0, {str(ROOT)!r})
        from pyspark.sql import SparkSession
        SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false") \\
            .config("spark.checkpoint.dir", {os.path.join(out, "ck")!r}).getOrCreate().sparkContext.setLogLevel("ERROR")
        from arribo.plans.cli import main
        main(["report", "--input", {raw!r}, "--rows", "3"])
        main(["explore", "--input", {periods!r}, "--rows", "3"])
        main(["explore", "--input", {periods_csv!r}, "--rows", "3"])
        main(["report", "--input", {csv_folder!r}, "--csv", "--rows", "5"])
        main(["clean-export", "--input", {raw!r}, "--output", {os.path.join(out, "export")!r}, "--rows", "3"])
        main(["quarantine", "--input", {raw!r}, "--output", {os.path.join(out, "checked")!r}])
        main(["dedup", "--input", {raw!r}, "--output", {os.path.join(out, "dedup")!r}])
        main(["validate-periods", "--input", {periods!r}, "--output", {os.path.join(out, "periods")!r}])
        main(["upsert", "--input", {raw!r}, "--output", {os.path.join(out, "curated")!r}])
        main(["publish", "--input", {raw!r}, "--output", {os.path.join(out, "topic")!r}])
        main(["stream-leaderboard", "--input", {os.path.join(out, "topic")!r}, "--output", {os.path.join(out, "board")!r},
              "--available-now", "--refresh-seconds", "0.1"])
        main(["stream-counts", "--input", {lines!r}, "--output", {os.path.join(out, "counts")!r}, "--available-now", "--rows", "3"])
        """
    )
    done = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, timeout=900)
    assert done.returncode == 0, done.stderr[-3000:]
    printed = done.stdout
    for table in ("== schema", "== summary", "== top_nationalities", "== above", "== describe"):
        assert table in printed, table
    assert "total_visitantes" in printed and "Varessia" in printed
    assert "|5234.5|2024-01-01|2024-01-31|" in printed.replace(" ", "")
    assert "|7000|2024|Enero|Omega|" in printed.replace(" ", "")
    for folder in ("export/cleaned", "export/outliers", "export/sorted", "checked/clean", "checked/quarantine", "dedup", "periods/valid", "periods/failing"):
        assert os.path.exists(os.path.join(out, folder, "_SUCCESS")), folder
    assert [name.split("-")[0] for name in os.listdir(os.path.join(out, "curated"))] == ["version=000000000001"]
