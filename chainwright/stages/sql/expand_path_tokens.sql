-- uses: script_destinations
SELECT instance, job_id, step_id, output_path FROM script_destinations
