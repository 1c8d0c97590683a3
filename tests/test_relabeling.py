from harvestlens.operators.revisions import find_label_changes
from harvestlens.sources.tables import read_table


def test_label_changes_do_not_rescan_source_tables(spark, data_dir, harvests):
    revisions_df = read_table(spark, data_dir, "harvest_revisions")
    input_files = find_label_changes(harvests, revisions_df).inputFiles()
    assert input_files and not {
        *harvests.inputFiles(),
        *revisions_df.inputFiles(),
    } & set(input_files)
