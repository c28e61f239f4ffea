"""Reports, pipeline jobs and runnable analyses built from the operators."""
