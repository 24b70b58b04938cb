"""Jobs and reports. Each is a function that takes a SparkSession and the input table directory.

Jobs that write tables also take ``output``, the warehouse directory, which defaults to a new
directory on the session's shared storage. Rerunning a job with the same output resumes from the
state stored there.

Common job parameters:

* ``districts``, ``meters`` and ``concentrators`` are the expected fleet sizes. They default to the
  registry row counts, and a job fails if neither the value nor the registry is available.
* ``limits`` sets the valid reading ranges, and ``fault_share`` the fault rate threshold for a risk.
* ``batch_bytes`` is the input size of each streaming micro-batch. It does not affect the result.
"""
