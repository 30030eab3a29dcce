"""Many staged folders are listed in few tasks."""

import pytest

from tidemark.sources.stage import LISTING_TASKS, grouped_listing, new_file_stream, read_stage_files

FOLDERS = 60


@pytest.fixture
def stage(tmp_path):
    for number in range(FOLDERS):
        folder = tmp_path / "stage" / f"batch_id=b{number}"
        folder.mkdir(parents=True)
        (folder / "tickets.json").write_text('{"data":[]}')
    return str(tmp_path / "stage")


def most_tasks(spark, group):
    tracker = spark.sparkContext.statusTracker()
    stages = [stage for job in tracker.getJobIdsForGroup(group) for stage in tracker.getJobInfo(job).stageIds]
    return max(tracker.getStageInfo(stage).numTasks for stage in stages)


@pytest.mark.parametrize("read", [new_file_stream, read_stage_files])
def test_opening_a_stage(spark, stage, read):
    spark.sparkContext.setJobGroup(f"open-{read.__name__}", "")
    read(spark, stage)
    assert most_tasks(spark, f"open-{read.__name__}") <= 4 * spark.sparkContext.defaultParallelism


def test_a_running_stream(spark, stage, tmp_path):
    before, taken = spark.conf.get(LISTING_TASKS, None), []
    with grouped_listing(spark):
        query = new_file_stream(spark, stage).writeStream.foreachBatch(lambda batch, _: taken.append(batch.count())).option(
            "checkpointLocation", f"{tmp_path}/checkpoint").trigger(availableNow=True).start()
        query.awaitTermination()
    assert taken == [FOLDERS]
    assert most_tasks(spark, str(query.runId)) <= 4 * spark.sparkContext.defaultParallelism
    assert spark.conf.get(LISTING_TASKS, None) == before
