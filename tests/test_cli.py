"""The command-line entry points of the batch ranking and the streaming ingest."""

import glob
import os

from aidledger.plans import ranking_job
from aidledger.sources.keyed_table import KeyedTable
from aidledger.sources.tables import MESSAGES, RECORDS, read_table
from aidledger.streaming import ingest


def test_ranking_job_command_line(spark, work_dir):
    source = os.path.join(work_dir, "in")
    os.makedirs(source)
    # A made-up export file: BOM, mixed-case header, quoted name, cents, bad amount.
    with open(os.path.join(source, "a.csv"), "w", encoding="utf-8") as out:
        out.write("\ufeffCode postal de la commune de residence;Nom prenom ou raison sociale;"
                  "Libelle de la commune de residence;Montant total\n")
        out.write('01000;"EARL ""A""; B";VALBRUNE;12.99\n01000;X;VALBRUNE;1000.50\n')
        out.write("02000;Y;LAON;7\n03000;Z;;n/a\n")
    output = os.path.join(work_dir, "out")
    assert ranking_job.main([source, output, os.path.join(work_dir, "work")]) == 0
    (part,) = glob.glob(os.path.join(output, "part-*"))
    with open(part, encoding="utf-8") as handle:
        assert handle.read().splitlines() == ["VALBRUNE,1012", "LAON,7", ","]
    assert ranking_job.main([source]) == 2


def test_ingest_command_line_available_now(spark, small_tables_dir, work_dir):
    landing = os.path.join(work_dir, "landing")
    read_table(spark, small_tables_dir, MESSAGES).write.parquet(landing)
    table = os.path.join(work_dir, "keyed")
    store = KeyedTable(spark, table)
    store.replace(read_table(spark, small_tables_dir, RECORDS))
    topics = ",".join(
        r.topic for r in read_table(spark, small_tables_dir, MESSAGES).select("topic").distinct().collect()
    )
    code = ingest.main(
        ["--topics", topics, "--table", table, "--landing-path", landing,
         "--starting-offsets", "earliest", "--available-now"]
    )
    assert code == 0
    assert os.path.isdir(os.path.join(table, "_checkpoint"))
    assert store.read().count() >= read_table(spark, small_tables_dir, RECORDS).count()


def test_ranking_job_reads_each_file_by_its_own_header(spark, work_dir):
    source = os.path.join(work_dir, "in")
    os.makedirs(source)
    # Made-up export files with different column orders and a short line.
    with open(os.path.join(source, "2023.csv"), "w", encoding="utf-8") as out:
        out.write("MONTANT TOTAL;LIBELLE DE LA COMMUNE DE RESIDENCE;NOM PRENOM OU RAISON SOCIALE;"
                  "CODE POSTAL DE LA COMMUNE DE RESIDENCE\n")
        out.write("10.5;LAON;A;02000\n5;VALBRUNE;B;02000\n")
    with open(os.path.join(source, "2024.csv"), "w", encoding="utf-8") as out:
        out.write("Annee;Code postal de la commune de residence;Libelle de la commune de residence;"
                  "Nom prenom ou raison sociale;Montant total\r\n")
        out.write("2024;02000;LAON;C;3\r\n2024;02000;VALBRUNE\r\n")
    output = os.path.join(work_dir, "out")
    work = os.path.join(work_dir, "work")
    result = ranking_job.run_commune_ranking(spark, source, output, work_dir=work)
    assert sorted(tuple(r) for r in result.collect()) == [("LAON", 13, 1), ("VALBRUNE", 5, 2)]
    quarantined = spark.read.parquet(os.path.join(work, "quarantine")).collect()
    assert [(r.reason, r.n_fields) for r in quarantined] == [("short", 3)]
