"""Jobs: each combines sources and operators into one end-to-end computation.

Every ``run_*`` function takes a Spark session and the folder holding the input
tables and returns the job's result as a DataFrame; jobs that write outputs put
them below the shared workspace (see ``parcelcast.workspace``).
"""
