"""`python -m tenderlens.llm <job> <data folder> [options]`"""

from tenderlens.cli import discover_jobs, main
from tenderlens.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
