-- Every topic record once: partition, offset and value.
SELECT part_no, rec_offset, value FROM stream_records
