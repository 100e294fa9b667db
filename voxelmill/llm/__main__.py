"""Run a text job from the command line: `python -m voxelmill.llm JOB --data FOLDER`."""

from voxelmill import cli
from voxelmill.llm import jobs

cli.main(
    parser=cli.build_job_parser(
        "voxelmill.llm", jobs.__doc__, cli.discover_jobs([jobs])
    )
)
