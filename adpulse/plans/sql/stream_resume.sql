-- Every topic record once across a stop and restart.
SELECT part_no, rec_offset, value FROM stream_records
