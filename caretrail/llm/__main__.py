from caretrail.cli import main
from caretrail.llm import jobs
from caretrail.plans.catalog import jobs_in

main(jobs=jobs_in(jobs))
