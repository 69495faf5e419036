-- However the edits arrive, the master ends up as after one batch of all of them.
FROM ${maintain_workers}
