"""The batch jobs, by subject.

Every job takes a session and the folder of the input tables, and returns a DataFrame. Jobs that
write also take ``output_dir``. Beside the jobs, each subject's ``sql`` module states their results
in plain DuckDB SQL, which the tests hold them to.
"""
