sum(replace(completion_rate::VARCHAR::DECIMAL(38, 21)::VARCHAR, '.', '')::HUGEINT)
