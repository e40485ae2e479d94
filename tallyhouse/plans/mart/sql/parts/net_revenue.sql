list_sum([0, total_amount, total_rebill_amount, -returned_amount])::DECIMAL(20, 4)
