xor(4294967295, list_reduce(
    [get_bit(encode($1)::BIT, xor(place, 7)::INTEGER)::BIGINT FOR place IN range(8 * strlen($1))],
    lambda crc, next_bit: xor(crc >> 1, (xor(crc, next_bit) & 1) * '0xEDB88320'::BIGINT),
    4294967295
))
