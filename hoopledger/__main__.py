from hoopledger.cli import main

raise SystemExit(main())
