-- Status gate of each catalog fetch and of its run.
SELECT doc_id, run_id, account, entity, status, coalesce(status = 200, false) AS passed,
       bool_and(coalesce(status = 200, false)) OVER (PARTITION BY run_id) AS run_ok
FROM snapshot_docs
