"""Query plans of the platform: each public function takes (spark, root) and returns a DataFrame."""
