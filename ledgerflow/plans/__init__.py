"""End-to-end jobs.  Each public function takes a session and the folder that
holds the input tables (plus, for jobs that write, an output folder)."""
