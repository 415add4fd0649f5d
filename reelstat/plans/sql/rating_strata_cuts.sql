-- uses: valid, split
SELECT cut_no, cut FROM cuts
