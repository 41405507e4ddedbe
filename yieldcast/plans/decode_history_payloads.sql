-- Each history message's bytes as text.
SELECT msg_partition, msg_offset, decode(value) AS json FROM crop_topic
